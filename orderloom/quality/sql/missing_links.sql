-- uses: table_orders, table_order_items, table_order_payments, table_order_reviews
-- uses: table_products, table_sellers, table_customers, table_geolocation
WITH cells (table_name, column_name, cell) AS (
    SELECT 'orders', 'order', order_id FROM table_orders
    UNION ALL SELECT 'order_items', 'order', order_id FROM table_order_items
    UNION ALL SELECT 'order_payments', 'order', order_id FROM table_order_payments
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM table_order_reviews
    UNION ALL SELECT 'order_items', 'product', product_id FROM table_order_items
    UNION ALL SELECT 'products', 'product', product_id FROM table_products
    UNION ALL SELECT 'order_items', 'seller', seller_id FROM table_order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM table_sellers
    UNION ALL SELECT 'customers', 'prefix', customer_zip_code_prefix FROM table_customers
    UNION ALL SELECT 'geolocation', 'prefix', customer_zip_code_prefix FROM table_geolocation
)
SELECT from_table, to_table, count(f.table_name) AS checked_rows,
    count(f.table_name) - count(f.cell) AS null_links,
    count(f.cell) - count(t.cell) AS unmatched_rows
FROM (
    VALUES ('order_items', 'orders', 'order'), ('orders', 'order_items', 'order'),
        ('order_payments', 'orders', 'order'), ('orders', 'order_payments', 'order'),
        ('order_reviews', 'orders', 'order'), ('orders', 'order_reviews', 'order'),
        ('order_items', 'products', 'product'), ('order_items', 'sellers', 'seller'),
        ('customers', 'geolocation', 'prefix')
) AS links (from_table, to_table, via)
LEFT JOIN cells AS f ON f.table_name = from_table AND f.column_name = via
LEFT JOIN (SELECT DISTINCT * FROM cells) AS t
    ON t.table_name = to_table AND t.column_name = via AND t.cell = f.cell
GROUP BY ALL
