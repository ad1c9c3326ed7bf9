-- uses: forecast_next_month_sales, checked_increments
WITH latest AS (
    FROM checked_increments
    QUALIFY outcome = 'kept' AND exported_at = max(exported_at) OVER (PARTITION BY order_id)
),
later_items AS (
    SELECT date_trunc('month', order_purchase_timestamp) AS sales_month,
        coalesce(product_category_name, 'unknown') AS category,
        TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)) AS price
    FROM (
        SELECT DISTINCT ON (order_id, order_item_id)
            order_id, order_item_id, product_id, seller_id, shipping_limit_date, price
        FROM latest
        WHERE order_item_id IS NOT NULL
        ORDER BY ALL NULLS LAST
    )
    JOIN (
        SELECT DISTINCT ON (order_id) order_id, customer_id, order_status, order_purchase_timestamp
        FROM latest
        ORDER BY ALL
    ) USING (order_id)
    LEFT JOIN (
        SELECT product_id, min(product_category_name) AS product_category_name
        FROM latest
        GROUP BY product_id
    ) USING (product_id)
)
SELECT series_kind, series_name, forecast_month, forecast_revenue,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS actual_revenue,
    (forecast_revenue - actual_revenue) / nullif(actual_revenue, 0) AS error_share
FROM forecast_next_month_sales
LEFT JOIN later_items
    ON sales_month = forecast_month AND (series_kind = 'total' OR series_name = category)
GROUP BY series_kind, series_name, forecast_month, forecast_revenue
