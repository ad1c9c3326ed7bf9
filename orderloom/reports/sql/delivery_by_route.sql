-- uses: sold_items, table_orders
SELECT seller_state, customer_state, count(*) AS order_count, avg(days_taken) AS avg_days,
    quantile_cont(days_taken, 0.5) AS median_days, quantile_cont(days_taken, 0.9) AS p90_days,
    count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
        AS late_orders
FROM (SELECT DISTINCT order_id, seller_state, customer_state FROM sold_items)
JOIN (
    SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 864e8
        AS days_taken
    FROM table_orders
) USING (order_id)
WHERE days_taken >= 0
GROUP BY ALL
