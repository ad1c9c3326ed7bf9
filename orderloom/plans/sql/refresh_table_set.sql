-- uses: sink_table_set, kept_increments
SELECT table_name, row_count AS rows_before, rows_after
FROM sink_table_set
LEFT JOIN (
    FROM (
        SELECT count(DISTINCT customer_unique_id) AS customers,
            count(DISTINCT customer_zip_code_prefix) AS geolocation,
            count(DISTINCT seller_id) AS sellers,
            count(DISTINCT product_id) AS products,
            count(DISTINCT review_id) AS order_reviews,
            count(DISTINCT order_id || '|' || payment_sequential) AS order_payments,
            count(DISTINCT order_id) AS orders,
            count(DISTINCT order_id || '|' || order_item_id) AS order_items
        FROM kept_increments
    ) UNPIVOT (rows_after FOR table_name IN (COLUMNS(*)))
) USING (table_name)
