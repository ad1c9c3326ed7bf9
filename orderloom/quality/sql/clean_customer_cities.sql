-- uses: table_customers
SELECT * EXCLUDE (holders),
    if(
        customer_zip_code_prefix IS NULL,
        plain_city,
        first(plain_city) OVER (
            PARTITION BY customer_zip_code_prefix ORDER BY holders DESC, plain_city
        )
    ) AS standard_city
FROM (
    SELECT customer_unique_id, customer_zip_code_prefix,
        nullif(trim(regexp_replace(
            lower(strip_accents(customer_city)), '[[:space:]]+', ' ', 'g'
        ), ' '), '') AS plain_city,
        count(plain_city) OVER (PARTITION BY customer_zip_code_prefix, plain_city) AS holders
    FROM table_customers
)
