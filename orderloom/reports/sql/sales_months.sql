-- Every month from the first to the last sale, numbered from 0.
-- uses: sold_items
SELECT sales_month::DATE AS sales_month, row_number() OVER (ORDER BY sales_month) - 1 AS month_no
FROM (
    SELECT unnest(generate_series(
        date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH
    )) AS sales_month
    FROM sold_items
)
