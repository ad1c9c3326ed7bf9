-- uses: kept_sales, kept_increments
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    exported_at
FROM (FROM kept_sales UNION ALL BY NAME FROM kept_increments)
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY exported_at DESC NULLS LAST,
        product_id, seller_id, shipping_limit_date, price, freight_value
) = 1
