-- uses: sold_items, table_order_items, table_orders, table_order_reviews
SELECT seller_id, item_count, order_count, revenue,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank, late_handover_share,
    coalesce(review_count, 0) AS review_count, avg_review_score
FROM (
    SELECT sold_items.seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
        coalesce(sum(sold_items.price), 0)::DECIMAL(28, 2) AS revenue,
        avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_handover_share
    FROM sold_items
    JOIN table_order_items USING (order_id, order_item_id)
    JOIN table_orders USING (order_id)
    WHERE sold_items.seller_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT seller_id, count(*) AS review_count, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold_items)
    JOIN table_order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
) USING (seller_id)
