-- uses: table_order_reviews, table_orders
SELECT
    CASE
        WHEN delay IS NULL THEN 'unknown'
        WHEN delay <= 0 THEN 'on_time'
        WHEN delay <= 3 THEN 'late_1_3'
        WHEN delay <= 7 THEN 'late_4_7'
        ELSE 'late_8_plus'
    END AS delay_band,
    count(*) AS review_count, avg(review_score) AS avg_score,
    avg((review_score <= 2)::INT) AS low_share,
    count(review_comment_message) / count(*) AS message_share
FROM table_order_reviews
JOIN (
    SELECT order_id,
        order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM table_orders
) USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
