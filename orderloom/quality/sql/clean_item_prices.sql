-- uses: sold_items
SELECT order_id, order_item_id, product_id, price, usual_price,
    CASE
        WHEN price IS NULL THEN 'unusable'
        WHEN price <= 0 THEN 'not_positive'
        WHEN price > 5 * usual_price::DECIMAL(28, 2) THEN 'too_high'
        WHEN 5 * price::DECIMAL(28, 2) < usual_price THEN 'too_low'
    END AS fault
FROM sold_items
LEFT JOIN (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM sold_items
    WHERE price > 0
    GROUP BY product_id
) USING (product_id)
WHERE fault IS NOT NULL
