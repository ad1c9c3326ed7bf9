-- uses: clean_sales
SELECT date_trunc('month', order_date)::DATE AS sales_month,
    count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    min(order_date) AS first_order, max(order_date) AS last_order
FROM clean_sales
GROUP BY ALL
