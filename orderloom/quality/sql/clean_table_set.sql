-- uses: table_counts, table_customers, table_products, table_order_reviews
-- uses: clean_customer_cities, clean_product_measures, clean_review_text
-- uses: clean_order_timeline, clean_item_prices
SELECT table_name, row_count, count(*) FILTER (changed > 0) AS changed_rows,
    coalesce(sum(changed), 0)::BIGINT AS changed_values, count(*) FILTER (flagged) AS flagged_rows
FROM table_counts
LEFT JOIN (
    SELECT 'customers' AS table_name,
        (customer_city IS DISTINCT FROM standard_city)::INT AS changed, false AS flagged
    FROM table_customers JOIN clean_customer_cities USING (customer_unique_id)
    UNION ALL
    SELECT 'products', (a.product_weight_g IS DISTINCT FROM b.product_weight_g)::INT
        + (a.product_length_cm IS DISTINCT FROM b.product_length_cm)::INT
        + (a.product_height_cm IS DISTINCT FROM b.product_height_cm)::INT
        + (a.product_width_cm IS DISTINCT FROM b.product_width_cm)::INT, false
    FROM table_products AS a JOIN clean_product_measures AS b USING (product_id)
    UNION ALL
    SELECT 'order_reviews', (a.review_score IS DISTINCT FROM b.review_score)::INT
        + (a.review_comment_title IS DISTINCT FROM b.review_comment_title)::INT
        + (a.review_comment_message IS DISTINCT FROM b.review_comment_message)::INT, false
    FROM table_order_reviews AS a JOIN clean_review_text AS b USING (review_id)
    UNION ALL
    SELECT 'orders', 0, true FROM clean_order_timeline GROUP BY order_id
    UNION ALL
    SELECT 'order_items', 0, true FROM clean_item_prices
) USING (table_name)
GROUP BY table_name, row_count
