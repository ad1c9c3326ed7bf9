-- uses: category_months
SELECT category, month(sales_month)::INT AS month_of_year, count(*)::INT AS year_count,
    avg(revenue::DOUBLE / baseline) AS seasonal_factor
FROM (
    SELECT m.category, m.sales_month, m.revenue,
        sum(near.revenue * if(abs(near.month_no - m.month_no) = 6, 1, 2))::DOUBLE / 24 AS baseline
    FROM category_months AS m
    JOIN category_months AS near
        ON near.category = m.category AND abs(near.month_no - m.month_no) <= 6
    GROUP BY m.category, m.sales_month, m.revenue
    HAVING count(*) = 13
)
WHERE baseline > 0
GROUP BY ALL
