-- uses: kept_sales
SELECT DISTINCT ON (customer_unique_id)
    customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM kept_sales
WHERE customer_unique_id IS NOT NULL
ORDER BY ALL NULLS LAST
