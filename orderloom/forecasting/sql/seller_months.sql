-- Each seller's sales in every month from their first one to the end of the history.
-- uses: sold_items
SELECT seller_id, sales_month, count(order_id) AS item_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT seller_id, unnest(generate_series(
        date_trunc('month', min(order_date)), (SELECT max(order_date) FROM sold_items),
        INTERVAL 1 MONTH
    ))::DATE AS sales_month
    FROM sold_items
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
LEFT JOIN (SELECT *, date_trunc('month', order_date)::DATE AS sales_month FROM sold_items)
    USING (seller_id, sales_month)
GROUP BY ALL
