-- Each category's revenue in every month of the history.
-- uses: sold_items, sales_months
SELECT category, sales_month, month_no, coalesce(sum(price), 0) AS revenue
FROM (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM sold_items)) AS category FROM sales_months
)
LEFT JOIN (SELECT *, date_trunc('month', order_date)::DATE AS sales_month FROM sold_items)
    USING (category, sales_month)
GROUP BY ALL
