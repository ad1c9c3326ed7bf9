-- A value is wrapped in a list so that null counts as a value of its own.
-- uses: kept_sales
SELECT 'customers' AS table_name, customer_unique_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT (customer_zip_code_prefix, customer_city, customer_state)) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [customer_zip_code_prefix]) > 1, 'customer_zip_code_prefix', NULL),
        if(count(DISTINCT [customer_city]) > 1, 'customer_city', NULL),
        if(count(DISTINCT [customer_state]) > 1, 'customer_state', NULL)
    ) AS differing_columns
FROM kept_sales WHERE key_value IS NOT NULL GROUP BY key_value HAVING version_count > 1
UNION ALL
SELECT 'sellers' AS table_name, seller_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT (seller_zip_code_prefix, seller_city, seller_state)) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [seller_zip_code_prefix]) > 1, 'seller_zip_code_prefix', NULL),
        if(count(DISTINCT [seller_city]) > 1, 'seller_city', NULL),
        if(count(DISTINCT [seller_state]) > 1, 'seller_state', NULL)
    ) AS differing_columns
FROM kept_sales WHERE key_value IS NOT NULL GROUP BY key_value HAVING version_count > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT (product_category_name, product_category_name_english, product_name_lenght,
        product_description_lenght, product_photos_qty, product_weight_g, product_length_cm,
        product_height_cm, product_width_cm)) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [product_category_name]) > 1, 'product_category_name', NULL),
        if(count(DISTINCT [product_category_name_english]) > 1,
            'product_category_name_english', NULL),
        if(count(DISTINCT [product_name_lenght]) > 1, 'product_name_lenght', NULL),
        if(count(DISTINCT [product_description_lenght]) > 1, 'product_description_lenght', NULL),
        if(count(DISTINCT [product_photos_qty]) > 1, 'product_photos_qty', NULL),
        if(count(DISTINCT [product_weight_g]) > 1, 'product_weight_g', NULL),
        if(count(DISTINCT [product_length_cm]) > 1, 'product_length_cm', NULL),
        if(count(DISTINCT [product_height_cm]) > 1, 'product_height_cm', NULL),
        if(count(DISTINCT [product_width_cm]) > 1, 'product_width_cm', NULL)
    ) AS differing_columns
FROM kept_sales WHERE key_value IS NOT NULL GROUP BY key_value HAVING version_count > 1
UNION ALL
SELECT 'order_reviews' AS table_name, review_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT (order_id, review_score, review_comment_title, review_comment_message,
        review_creation_date, review_answer_timestamp)) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
        if(count(DISTINCT [review_score]) > 1, 'review_score', NULL),
        if(count(DISTINCT [review_comment_title]) > 1, 'review_comment_title', NULL),
        if(count(DISTINCT [review_comment_message]) > 1, 'review_comment_message', NULL),
        if(count(DISTINCT [review_creation_date]) > 1, 'review_creation_date', NULL),
        if(count(DISTINCT [review_answer_timestamp]) > 1, 'review_answer_timestamp', NULL)
    ) AS differing_columns
FROM kept_sales WHERE key_value IS NOT NULL GROUP BY key_value HAVING version_count > 1
UNION ALL
SELECT 'order_payments' AS table_name, order_id || '|' || payment_sequential AS key_value,
    count(*) AS row_count,
    count(DISTINCT (payment_type, payment_installments, payment_value)) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
        if(count(DISTINCT [payment_installments]) > 1, 'payment_installments', NULL),
        if(count(DISTINCT [payment_value]) > 1, 'payment_value', NULL)
    ) AS differing_columns
FROM kept_sales WHERE key_value IS NOT NULL GROUP BY key_value HAVING version_count > 1
UNION ALL
SELECT 'orders' AS table_name, order_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT (customer_id, order_status, order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date))
        AS version_count,
    concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [order_status]) > 1, 'order_status', NULL),
        if(count(DISTINCT [order_purchase_timestamp]) > 1, 'order_purchase_timestamp', NULL),
        if(count(DISTINCT [order_approved_at]) > 1, 'order_approved_at', NULL),
        if(count(DISTINCT [order_delivered_carrier_date]) > 1,
            'order_delivered_carrier_date', NULL),
        if(count(DISTINCT [order_delivered_customer_date]) > 1,
            'order_delivered_customer_date', NULL),
        if(count(DISTINCT [order_estimated_delivery_date]) > 1,
            'order_estimated_delivery_date', NULL)
    ) AS differing_columns
FROM kept_sales WHERE key_value IS NOT NULL GROUP BY key_value HAVING version_count > 1
UNION ALL
SELECT 'order_items' AS table_name, order_id || '|' || order_item_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT (product_id, seller_id, shipping_limit_date, price, freight_value)) AS
        version_count,
    concat_ws(',',
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [seller_id]) > 1, 'seller_id', NULL),
        if(count(DISTINCT [shipping_limit_date]) > 1, 'shipping_limit_date', NULL),
        if(count(DISTINCT [price]) > 1, 'price', NULL),
        if(count(DISTINCT [freight_value]) > 1, 'freight_value', NULL)
    ) AS differing_columns
FROM kept_sales WHERE key_value IS NOT NULL GROUP BY key_value HAVING version_count > 1
