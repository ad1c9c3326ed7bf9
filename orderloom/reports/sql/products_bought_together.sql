-- uses: sold_items
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM sold_items WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.product_orders AS orders_a, b.product_orders AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM members)
        / (a.product_orders * b.product_orders) AS lift
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
