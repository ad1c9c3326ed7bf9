-- uses: sold_items
SELECT cohort_month, months_since,
    first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
    active_customers, active_customers / cohort_size AS retention, revenue
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        count(DISTINCT customer_unique_id) AS active_customers,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_unique_id))::DATE
            AS cohort_month
        FROM sold_items
        WHERE customer_unique_id IS NOT NULL
    )
    GROUP BY ALL
)
