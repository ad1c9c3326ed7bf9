SELECT DISTINCT customer_zip_code_prefix FROM sales_wide WHERE customer_zip_code_prefix IS NOT NULL
