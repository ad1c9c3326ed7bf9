-- The raw extract with its parsed values and the reason, if any, why cleaning drops a row.
SELECT *,
    CASE
        WHEN order_id IS NULL THEN 'order_id'
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN parsed_purchase IS NULL THEN 'order_date'
        WHEN parsed_price IS NULL OR isnan(parsed_price) THEN 'sales_price'
        WHEN order_status IS NULL OR order_status NOT IN ('delivered', 'shipped') THEN 'status'
    END AS reject_reason
FROM (
    SELECT *,
        CASE WHEN order_purchase_timestamp ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
            THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS parsed_purchase,
        CASE WHEN shipping_limit_date ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
            THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS parsed_limit,
        CASE WHEN price ~ '^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *$'
            THEN TRY_CAST(price AS DOUBLE) END AS parsed_price,
        CASE WHEN freight_value ~ '^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *$'
            THEN TRY_CAST(freight_value AS DOUBLE) END AS parsed_freight
    FROM sales_wide
)
