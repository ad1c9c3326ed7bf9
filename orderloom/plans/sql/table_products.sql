-- uses: kept_sales
SELECT DISTINCT ON (product_id) COLUMNS('^product_')
FROM kept_sales
WHERE product_id IS NOT NULL
ORDER BY ALL NULLS LAST
