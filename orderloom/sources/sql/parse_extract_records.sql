-- uses: split_records
SELECT * REPLACE (
    CASE WHEN order_approved_at ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
        THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S')
    END AS order_approved_at,
    CASE WHEN order_delivered_carrier_date ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
        THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')
    END AS order_delivered_carrier_date,
    CASE WHEN order_delivered_customer_date ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
        THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
    END AS order_delivered_customer_date,
    CASE WHEN order_estimated_delivery_date ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
        THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')
    END AS order_estimated_delivery_date,
    CASE WHEN order_item_id ~ '^[+-]?\d+$'
        THEN TRY_CAST(order_item_id AS BIGINT) END AS order_item_id,
    CASE WHEN product_name_lenght ~ '^[+-]?\d+$'
        THEN TRY_CAST(product_name_lenght AS INT) END AS product_name_lenght,
    CASE WHEN product_description_lenght ~ '^[+-]?\d+$'
        THEN TRY_CAST(product_description_lenght AS INT) END AS product_description_lenght,
    CASE WHEN product_photos_qty ~ '^[+-]?\d+$'
        THEN TRY_CAST(product_photos_qty AS INT) END AS product_photos_qty,
    CASE WHEN product_weight_g ~ '^[+-]?\d+$'
        THEN TRY_CAST(product_weight_g AS INT) END AS product_weight_g,
    CASE WHEN product_length_cm ~ '^[+-]?\d+$'
        THEN TRY_CAST(product_length_cm AS INT) END AS product_length_cm,
    CASE WHEN product_height_cm ~ '^[+-]?\d+$'
        THEN TRY_CAST(product_height_cm AS INT) END AS product_height_cm,
    CASE WHEN product_width_cm ~ '^[+-]?\d+$'
        THEN TRY_CAST(product_width_cm AS INT) END AS product_width_cm,
    CASE WHEN payment_sequential ~ '^[+-]?\d+$'
        THEN TRY_CAST(payment_sequential AS INT) END AS payment_sequential,
    CASE WHEN payment_installments ~ '^[+-]?\d+$'
        THEN TRY_CAST(payment_installments AS INT) END AS payment_installments,
    CASE WHEN payment_value ~ '^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *$'
        THEN TRY_CAST(payment_value AS DOUBLE) END AS payment_value,
    CASE WHEN review_score ~ '^[+-]?\d+$'
        THEN TRY_CAST(review_score AS INT) END AS review_score,
    CASE WHEN review_creation_date ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
        THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')
    END AS review_creation_date,
    CASE WHEN review_answer_timestamp ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
        THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')
    END AS review_answer_timestamp
)
FROM (
    SELECT record_id, unnest(names) AS column_name, unnest(fields) AS cell
    FROM split_records
    WHERE accepted AND well_formed
) PIVOT (max(cell) FOR column_name IN (
    order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    order_item_id, shipping_limit_date, price, freight_value, customer_unique_id,
    customer_zip_code_prefix, customer_city, customer_state, seller_id, seller_zip_code_prefix,
    seller_city, seller_state, product_id, product_category_name, product_category_name_english,
    product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
    product_length_cm, product_height_cm, product_width_cm, payment_sequential, payment_type,
    payment_installments, payment_value, review_id, review_score, review_comment_title,
    review_comment_message, review_creation_date, review_answer_timestamp
))
