-- uses: table_order_payments, table_orders
SELECT sales_month, payment_type, payment_count, order_count, amount_paid,
    amount_paid::DOUBLE / nullif(sum(amount_paid) OVER (PARTITION BY sales_month), 0)
        AS amount_share,
    avg_installments
FROM (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
        coalesce(payment_type, 'unknown') AS payment_type,
        count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
        coalesce(sum(TRY_CAST(payment_value::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2)
            AS amount_paid,
        avg(payment_installments) AS avg_installments
    FROM table_order_payments
    JOIN table_orders USING (order_id)
    GROUP BY 1, 2
)
