-- uses: kept_increments, table_customers, table_geolocation, table_sellers, table_products
-- uses: table_order_reviews, table_order_payments, table_orders, table_order_items
SELECT table_name, rows_before, rows_after - rows_before AS inserted_rows,
    incoming_rows - inserted_rows - unchanged_rows AS updated_rows, unchanged_rows, rows_after
FROM (
    SELECT 'customers', count(s.customer_unique_id), count(i.customer_unique_id),
        count(*) FILTER (i IS NOT DISTINCT FROM s), count(*)
    FROM (
        SELECT DISTINCT ON (customer_unique_id) customer_unique_id, customer_zip_code_prefix,
            customer_city, customer_state
        FROM kept_increments
        WHERE customer_unique_id IS NOT NULL
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY customer_unique_id)
        ORDER BY ALL NULLS LAST
    ) AS i
    FULL JOIN table_customers AS s USING (customer_unique_id)
    UNION ALL
    SELECT 'geolocation', count(s.customer_zip_code_prefix), count(i.customer_zip_code_prefix),
        count(*) FILTER (i IS NOT DISTINCT FROM s), count(*)
    FROM (
        SELECT DISTINCT ON (customer_zip_code_prefix) customer_zip_code_prefix
        FROM kept_increments
        WHERE customer_zip_code_prefix IS NOT NULL
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY customer_zip_code_prefix)
        ORDER BY ALL NULLS LAST
    ) AS i
    FULL JOIN table_geolocation AS s USING (customer_zip_code_prefix)
    UNION ALL
    SELECT 'sellers', count(s.seller_id), count(i.seller_id),
        count(*) FILTER (i IS NOT DISTINCT FROM s), count(*)
    FROM (
        SELECT DISTINCT ON (seller_id) seller_id, seller_zip_code_prefix, seller_city, seller_state
        FROM kept_increments
        WHERE seller_id IS NOT NULL
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY seller_id)
        ORDER BY ALL NULLS LAST
    ) AS i
    FULL JOIN table_sellers AS s USING (seller_id)
    UNION ALL
    SELECT 'products', count(s.product_id), count(i.product_id),
        count(*) FILTER (i IS NOT DISTINCT FROM s), count(*)
    FROM (
        SELECT DISTINCT ON (product_id) product_id, product_category_name,
            product_category_name_english, product_name_lenght, product_description_lenght,
            product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
            product_width_cm
        FROM kept_increments
        WHERE product_id IS NOT NULL
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY product_id)
        ORDER BY ALL NULLS LAST
    ) AS i
    FULL JOIN table_products AS s USING (product_id)
    UNION ALL
    SELECT 'order_reviews', count(s.review_id), count(i.review_id),
        count(*) FILTER (i IS NOT DISTINCT FROM s), count(*)
    FROM (
        SELECT DISTINCT ON (review_id) review_id, order_id, review_score, review_comment_title,
            review_comment_message, review_creation_date, review_answer_timestamp
        FROM kept_increments
        WHERE review_id IS NOT NULL
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY review_id)
        ORDER BY ALL NULLS LAST
    ) AS i
    FULL JOIN table_order_reviews AS s USING (review_id)
    UNION ALL
    SELECT 'order_payments', count(s.payment_sequential), count(i.payment_sequential),
        count(*) FILTER (i IS NOT DISTINCT FROM s), count(*)
    FROM (
        SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential,
            payment_type, payment_installments, payment_value
        FROM kept_increments
        WHERE payment_sequential IS NOT NULL
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY order_id, payment_sequential)
        ORDER BY ALL NULLS LAST
    ) AS i
    FULL JOIN table_order_payments AS s USING (order_id, payment_sequential)
    UNION ALL
    SELECT 'orders', count(s.order_id), count(i.order_id),
        count(*) FILTER (i IS NOT DISTINCT FROM s), count(*)
    FROM (
        SELECT DISTINCT ON (order_id) order_id, customer_id, order_status, order_purchase_timestamp,
            order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date
        FROM kept_increments
        WHERE order_id IS NOT NULL
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY order_id)
        ORDER BY ALL NULLS LAST
    ) AS i
    FULL JOIN table_orders AS s USING (order_id)
    UNION ALL
    SELECT 'order_items', count(s.order_item_id), count(i.order_item_id),
        count(*) FILTER (i IS NOT DISTINCT FROM s), count(*)
    FROM (
        SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, seller_id,
            shipping_limit_date, price, freight_value
        FROM kept_increments
        WHERE order_item_id IS NOT NULL
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY order_id, order_item_id)
        ORDER BY ALL NULLS LAST
    ) AS i
    FULL JOIN table_order_items AS s USING (order_id, order_item_id)
) AS counts (table_name, rows_before, incoming_rows, unchanged_rows, rows_after)
