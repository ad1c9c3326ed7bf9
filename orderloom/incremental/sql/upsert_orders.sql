-- uses: kept_sales, checked_increments
SELECT DISTINCT ON (order_id)
    order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    exported_at
FROM (
    FROM (FROM kept_sales UNION ALL BY NAME FROM checked_increments WHERE outcome <> 'missing')
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST) = 1
)
WHERE order_status IN ('delivered', 'shipped')
ORDER BY ALL NULLS LAST
