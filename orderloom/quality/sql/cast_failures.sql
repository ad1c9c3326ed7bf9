-- uses: checked_sales
SELECT column_name, regexp_replace(cell, '[0-9]', '9', 'g') AS value_shape, count(*) AS row_count,
    count(DISTINCT cell) AS distinct_values, min(cell) AS example_value
FROM (
    SELECT if(parsed_purchase IS NULL, order_purchase_timestamp, NULL) AS order_purchase_timestamp,
        if(parsed_limit IS NULL, shipping_limit_date, NULL) AS shipping_limit_date,
        if(parsed_price IS NULL, price, NULL) AS price,
        if(parsed_freight IS NULL, freight_value, NULL) AS freight_value
    FROM checked_sales
) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
