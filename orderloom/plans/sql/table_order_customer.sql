-- uses: kept_sales
SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM kept_sales GROUP BY ALL
