-- uses: category_months
SELECT if(category IS NULL, 'total', 'category') AS series_kind,
    coalesce(category, 'all') AS series_name,
    (max(sales_month) + INTERVAL 1 MONTH)::DATE AS forecast_month, count(*)::INT AS history_months,
    round(if(count(*) = 1, 0, regr_slope(revenue, month_no)), 6) AS monthly_slope,
    round(if(
        count(*) = 1,
        max(revenue),
        regr_intercept(revenue, month_no) + count(*) * regr_slope(revenue, month_no)
    ), 6) AS forecast_revenue
FROM (
    SELECT category, sales_month, month_no, sum(revenue)::DOUBLE AS revenue
    FROM category_months
    GROUP BY sales_month, month_no, ROLLUP (category)
)
GROUP BY category
