-- uses: sold_items
SELECT *,
    avg(revenue) OVER (by_day ROWS 6 PRECEDING)::DOUBLE AS avg_7_days,
    avg(revenue) OVER (by_day ROWS 27 PRECEDING)::DOUBLE AS avg_28_days,
    sum(revenue) OVER (PARTITION BY category, year(sales_day) ORDER BY sales_day)::DECIMAL(28, 2)
        AS year_to_date
FROM (
    SELECT category, sales_day, count(order_id) AS item_count,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM (
        SELECT category, unnest((
            SELECT generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY)
            FROM sold_items
        ))::DATE AS sales_day
        FROM (SELECT DISTINCT category FROM sold_items)
    )
    LEFT JOIN (SELECT *, order_date::DATE AS sales_day FROM sold_items) USING (category, sales_day)
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY category ORDER BY sales_day)
