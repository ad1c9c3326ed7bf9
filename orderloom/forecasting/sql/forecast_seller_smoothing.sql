-- uses: seller_months
WITH RECURSIVE smoothed (seller_id, sales_month, months, smooth_level, smooth_trend) AS (
    SELECT seller_id, min(sales_month), 1, arg_min(revenue, sales_month)::DOUBLE, 0::DOUBLE
    FROM seller_months
    GROUP BY seller_id
    UNION ALL
    SELECT m.seller_id, m.sales_month, months + 1,
        0.5 * revenue::DOUBLE + 0.5 * (smooth_level + smooth_trend) AS new_level,
        0.2 * (new_level - smooth_level) + 0.8 * smooth_trend
    FROM smoothed AS s
    JOIN seller_months AS m
        ON m.seller_id = s.seller_id AND m.sales_month = s.sales_month + INTERVAL 1 MONTH
)
SELECT seller_id, (sales_month + INTERVAL 1 MONTH)::DATE AS forecast_month,
    months AS history_months, smooth_level AS final_level, smooth_trend AS final_trend,
    smooth_level + smooth_trend AS forecast_revenue
FROM smoothed
QUALIFY months = max(months) OVER (PARTITION BY seller_id)
