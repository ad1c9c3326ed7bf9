-- uses: kept_sales
SELECT DISTINCT ON (order_id, payment_sequential)
    order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM kept_sales
WHERE payment_sequential IS NOT NULL
ORDER BY ALL NULLS LAST
