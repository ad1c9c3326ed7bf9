-- uses: kept_sales
SELECT DISTINCT customer_zip_code_prefix FROM kept_sales WHERE customer_zip_code_prefix IS NOT NULL
