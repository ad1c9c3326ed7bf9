-- uses: table_keys
SELECT names.table_name,
    count(table_keys.table_name) AS source_rows,
    count(table_keys.table_name) - count(key_value) AS null_key_rows,
    count(key_value) - count(DISTINCT key_value) AS duplicate_rows,
    count(DISTINCT key_value) AS written_rows
FROM (
    VALUES ('customers'), ('geolocation'), ('sellers'), ('products'),
        ('order_reviews'), ('order_payments'), ('orders'), ('order_items')
) AS names (table_name)
LEFT JOIN table_keys ON names.table_name = table_keys.table_name
GROUP BY names.table_name
