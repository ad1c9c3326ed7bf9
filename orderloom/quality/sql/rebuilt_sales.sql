-- The wide rows as the nine tables give them back.
-- uses: table_orders, table_order_items, table_order_payments, table_order_reviews
-- uses: table_products, table_sellers, table_order_customer, table_customers
SELECT * RENAME (
    order_purchase_timestamp AS order_date, price AS sales_price, order_status AS status
)
FROM table_orders
LEFT JOIN table_order_items USING (order_id)
LEFT JOIN table_order_payments USING (order_id)
LEFT JOIN table_order_reviews USING (order_id)
LEFT JOIN table_products USING (product_id)
LEFT JOIN table_sellers USING (seller_id)
LEFT JOIN table_order_customer USING (customer_id)
LEFT JOIN table_customers USING (customer_unique_id)
