-- uses: sold_items, sales_months
SELECT *, revenue::DOUBLE / nullif(order_count, 0) AS avg_order_value,
    (revenue - lag(revenue) OVER by_month)::DOUBLE / nullif(lag(revenue) OVER by_month, 0)
        AS revenue_growth
FROM (
    SELECT sales_month, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_unique_id) AS customer_count, count(order_id) AS item_count,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(freight), 0)::DECIMAL(28, 2) AS freight_total
    FROM sales_months
    LEFT JOIN sold_items ON date_trunc('month', order_date) = sales_month
    GROUP BY sales_month
)
WINDOW by_month AS (ORDER BY sales_month)
