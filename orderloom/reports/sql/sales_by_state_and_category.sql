-- uses: sold_items
SELECT ['state_category', 'state', 'category', 'total'][grouping(i.customer_state, i.category) + 1]
        AS grain,
    coalesce(i.customer_state, 'all') AS customer_state, coalesce(i.category, 'all') AS category,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_unique_id) AS customer_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(freight), 0)::DECIMAL(28, 2) AS freight_total
FROM sold_items AS i
GROUP BY CUBE (i.customer_state, i.category)
HAVING count(*) > 0
