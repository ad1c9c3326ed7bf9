-- uses: table_order_items, table_orders, table_order_customer, table_customers
-- uses: table_products, table_sellers
SELECT order_id, order_item_id, order_purchase_timestamp AS order_date,
    customer_unique_id, customer_zip_code_prefix,
    coalesce(customer_state, 'unknown') AS customer_state,
    product_id, coalesce(product_category_name, 'unknown') AS category,
    seller_id, seller_zip_code_prefix, coalesce(seller_state, 'unknown') AS seller_state,
    TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)) AS price,
    TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)) AS freight
FROM table_order_items
LEFT JOIN table_orders USING (order_id)
LEFT JOIN table_order_customer USING (customer_id)
LEFT JOIN table_customers USING (customer_unique_id)
LEFT JOIN table_products USING (product_id)
LEFT JOIN table_sellers USING (seller_id)
