-- uses: kept_sales, kept_increments
SELECT customer_unique_id, row_number() OVER by_time::INT AS version_no,
    prefix AS customer_zip_code_prefix, valid_from, lead(valid_from) OVER by_time AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    FROM (
        SELECT customer_unique_id, order_purchase_timestamp AS valid_from,
            min(customer_zip_code_prefix) AS prefix
        FROM (FROM kept_sales UNION ALL BY NAME FROM kept_increments)
        WHERE customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY prefix IS DISTINCT FROM
        lag(prefix) OVER (PARTITION BY customer_unique_id ORDER BY valid_from)
)
WINDOW by_time AS (PARTITION BY customer_unique_id ORDER BY valid_from)
