-- uses: sold_items
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS money_score
FROM (
    SELECT customer_unique_id,
        ((SELECT max(order_date) FROM sold_items)::DATE - max(order_date)::DATE)::INT
            AS recency_days,
        count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM sold_items
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
