-- The later deliveries with their times and amounts parsed, and what cleaning does with each row.
SELECT *,
    CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR order_purchase_timestamp IS NULL
            OR price IS NULL OR isnan(price) THEN 'missing'
        WHEN order_status IN ('delivered', 'shipped') THEN 'kept'
        ELSE 'status'
    END AS outcome
FROM (
    SELECT * REPLACE (
        CASE WHEN order_purchase_timestamp ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
            THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
        END AS order_purchase_timestamp,
        CASE WHEN shipping_limit_date ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
            THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
        CASE WHEN price ~ '^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *$'
            THEN TRY_CAST(price AS DOUBLE) END AS price,
        CASE WHEN freight_value ~ '^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *$'
            THEN TRY_CAST(freight_value AS DOUBLE) END AS freight_value
    )
    FROM sales_increments
)
