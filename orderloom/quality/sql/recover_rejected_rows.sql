-- uses: checked_sales
SELECT order_id, order_item_id, customer_id,
    CASE WHEN trim(order_purchase_timestamp, ' ') ~ '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?$'
        THEN TRY_CAST(trim(order_purchase_timestamp, ' ')[:19] AS TIMESTAMP) END AS order_date,
    CASE WHEN price ~ '^ *\$? *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|\d*,\d\d?|Infinity) *$'
        THEN TRY_CAST(translate(price, ',$ ', '.') AS DOUBLE) END AS sales_price,
    lower(trim(order_status, ' ')) AS status, reject_reason
FROM checked_sales
WHERE reject_reason NOT IN ('order_id', 'customer_id')
    AND order_date IS NOT NULL AND sales_price IS NOT NULL AND status IN ('delivered', 'shipped')
