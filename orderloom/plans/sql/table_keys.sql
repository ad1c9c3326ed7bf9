-- Each cleaned row's key in each of the eight tables, null where a part of it is missing.
-- uses: kept_sales
SELECT table_name, key_value
FROM (
    SELECT customer_unique_id AS customers, customer_zip_code_prefix AS geolocation,
        seller_id AS sellers, product_id AS products, review_id AS order_reviews,
        order_id || '|' || payment_sequential AS order_payments, order_id AS orders,
        order_id || '|' || order_item_id AS order_items
    FROM kept_sales
) UNPIVOT INCLUDE NULLS (key_value FOR table_name IN (COLUMNS(*)))
