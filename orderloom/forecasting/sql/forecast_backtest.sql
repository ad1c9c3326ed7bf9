-- uses: category_months
SELECT category, forecast_method, count(*)::INT AS test_months,
    round(avg(abs(forecast - revenue)), 6) AS mean_abs_error,
    round(sum(abs(forecast - revenue)) / nullif(sum(abs(revenue)), 0), 6) AS weighted_error
FROM (
    SELECT category, revenue,
        regr_intercept(revenue, month_no) OVER earlier
            + month_no * regr_slope(revenue, month_no) OVER earlier AS trend,
        lag(revenue, 1) OVER earlier::DOUBLE AS last_month,
        lag(revenue, 12) OVER earlier::DOUBLE AS last_year
    FROM category_months
    WINDOW earlier AS (
        PARTITION BY category ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY month_no >= 12
) UNPIVOT (forecast FOR forecast_method IN (trend, last_month, last_year))
GROUP BY category, forecast_method
