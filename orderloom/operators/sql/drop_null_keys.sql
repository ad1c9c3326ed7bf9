SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM sales_wide
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
