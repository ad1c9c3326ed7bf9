-- uses: sold_items
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT
        AS revenue_rank,
    product_id, item_count, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM (
    SELECT category, product_id, count(*) AS item_count,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM sold_items
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
