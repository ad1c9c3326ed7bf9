-- uses: sold_items
WITH aged AS (
    SELECT product_id, order_id,
        (date_trunc('month', max(order_date) OVER ()) + INTERVAL 1 MONTH)::DATE AS forecast_month,
        date_diff('month', forecast_month, order_date) AS month_no
    FROM sold_items
)
SELECT product_id, forecast_month, count(*)::INT AS history_months,
    sum(units)::BIGINT AS units_sold,
    round(greatest(if(count(*) = 1, max(units), regr_intercept(units, month_no)), 0), 6)
        AS forecast_units
FROM (
    SELECT product_id, forecast_month, month_no, count(order_id) AS units
    FROM (
        SELECT product_id, forecast_month, unnest(range(min(month_no), 0)) AS month_no
        FROM aged
        WHERE product_id IS NOT NULL
        GROUP BY product_id, forecast_month
    )
    LEFT JOIN aged USING (product_id, forecast_month, month_no)
    GROUP BY ALL
)
GROUP BY product_id, forecast_month
