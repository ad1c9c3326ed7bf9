-- uses: kept_sales
SELECT DISTINCT ON (order_id, order_item_id)
    order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM kept_sales
WHERE order_item_id IS NOT NULL
ORDER BY ALL NULLS LAST
