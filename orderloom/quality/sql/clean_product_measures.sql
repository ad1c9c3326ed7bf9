-- uses: table_products
SELECT product_id, category,
    max(filled) FILTER (measure = 'product_weight_g') AS product_weight_g,
    max(filled) FILTER (measure = 'product_length_cm') AS product_length_cm,
    max(filled) FILTER (measure = 'product_height_cm') AS product_height_cm,
    max(filled) FILTER (measure = 'product_width_cm') AS product_width_cm,
    (count(filled) - count(usable))::INT AS filled_count
FROM (
    SELECT product_id, coalesce(product_category_name, 'unknown') AS category, measure,
        if(stated > 0, stated::DOUBLE, NULL) AS usable,
        coalesce(
            usable,
            median(usable) OVER (PARTITION BY category, measure),
            median(usable) OVER (PARTITION BY measure)
        ) AS filled
    FROM table_products UNPIVOT INCLUDE NULLS (stated FOR measure IN (COLUMNS('_(g|cm)$')))
)
GROUP BY product_id, category
