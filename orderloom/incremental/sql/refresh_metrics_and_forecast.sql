-- uses: kept_sales, kept_increments, upsert_orders, upsert_order_items
WITH sold AS (
    SELECT order_id, customer_unique_id,
        date_trunc('month', order_purchase_timestamp) AS month_start,
        TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)) AS price,
        TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)) AS freight
    FROM upsert_order_items
    JOIN upsert_orders USING (order_id)
    LEFT JOIN (
        SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id
        FROM (FROM kept_sales UNION ALL BY NAME FROM kept_increments)
        ORDER BY customer_id, exported_at DESC NULLS LAST, customer_unique_id NULLS LAST
    ) USING (customer_id)
),
months AS (
    SELECT month_start::DATE AS sales_month, 'actual' AS row_kind,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_unique_id) AS customer_count, count(order_id) AS item_count,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(freight), 0)::DECIMAL(28, 2) AS freight_total,
        row_number() OVER (ORDER BY month_start) - 1 AS month_no
    FROM (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
            AS month_start
        FROM sold
    )
    LEFT JOIN sold USING (month_start)
    GROUP BY month_start
)
SELECT * EXCLUDE (month_no), revenue::DOUBLE / nullif(order_count, 0) AS avg_order_value,
    (revenue - lag(revenue) OVER by_month)::DOUBLE / nullif(lag(revenue) OVER by_month, 0)
        AS revenue_growth
FROM months
WINDOW by_month AS (ORDER BY sales_month)
UNION ALL BY NAME
SELECT (max(sales_month) + INTERVAL 1 MONTH)::DATE AS sales_month, 'forecast' AS row_kind,
    round(if(
        count(*) = 1,
        max(revenue)::DOUBLE,
        regr_intercept(revenue, month_no) + count(*) * regr_slope(revenue, month_no)
    ), 6) AS forecast_revenue
FROM months
HAVING count(*) > 0
