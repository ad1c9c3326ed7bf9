-- uses: checked_sales
SELECT sales_month, order_status, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY sales_month) AS order_share
FROM (
    SELECT date_trunc('month', min(parsed_purchase))::DATE AS sales_month,
        coalesce(min(order_status), 'unknown') AS order_status
    FROM checked_sales
    WHERE order_id IS NOT NULL AND parsed_purchase IS NOT NULL
    GROUP BY order_id
)
GROUP BY sales_month, order_status
