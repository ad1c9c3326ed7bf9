-- uses: drop_null_keys
SELECT DISTINCT ON (order_id, payment_sequential) * FROM drop_null_keys ORDER BY ALL NULLS LAST
