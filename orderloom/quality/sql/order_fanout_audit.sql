-- uses: kept_sales, sold_items
SELECT order_id, wide_rows, item_count, payment_count, review_count,
    greatest(item_count, 1) * greatest(payment_count, 1) * greatest(review_count, 1)
        AS expected_rows,
    wide_rows - expected_rows AS surplus_rows,
    coalesce(wide_price, 0)::DECIMAL(28, 2) AS wide_price,
    coalesce(item_price, 0)::DECIMAL(28, 2) AS item_price
FROM (
    SELECT order_id, count(*) AS wide_rows, count(DISTINCT order_item_id) AS item_count,
        count(DISTINCT payment_sequential) AS payment_count,
        count(DISTINCT review_id) AS review_count,
        sum(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2))) AS wide_price
    FROM kept_sales
    GROUP BY order_id
)
LEFT JOIN (SELECT order_id, sum(price) AS item_price FROM sold_items GROUP BY ALL) USING (order_id)
