-- uses: seller_months
SELECT *, lag(revenue, 1) OVER by_month AS revenue_lag_1,
    lag(revenue, 2) OVER by_month AS revenue_lag_2,
    lag(revenue, 12) OVER by_month AS revenue_lag_12,
    avg(revenue) OVER (by_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)::DOUBLE AS mean_prior_3
FROM (
    FROM seller_months
    UNION ALL
    SELECT seller_id, (max(sales_month) + INTERVAL 1 MONTH)::DATE, NULL, NULL
    FROM seller_months
    GROUP BY seller_id
)
WINDOW by_month AS (PARTITION BY seller_id ORDER BY sales_month)
