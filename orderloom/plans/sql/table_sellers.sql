-- uses: kept_sales
SELECT DISTINCT ON (seller_id) seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM kept_sales
WHERE seller_id IS NOT NULL
ORDER BY ALL NULLS LAST
