-- uses: table_orders, sold_items, table_order_payments
SELECT order_id, amount_due, amount_paid, (amount_paid - amount_due)::DECIMAL(28, 2) AS difference,
    CASE sign(difference)
        WHEN 0 THEN 'matched' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
    END AS verdict
FROM table_orders
LEFT JOIN (
    SELECT order_id,
        coalesce(sum(price) + sum(freight), sum(price), sum(freight))::DECIMAL(28, 2) AS amount_due
    FROM sold_items
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id,
        sum(TRY_CAST(payment_value::VARCHAR AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS amount_paid
    FROM table_order_payments
    GROUP BY order_id
) USING (order_id)
