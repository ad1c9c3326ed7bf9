-- The cleaned rows of the extract, under the extract's column names.
-- uses: checked_sales
SELECT * EXCLUDE (parsed_purchase, parsed_limit, parsed_price, parsed_freight, reject_reason)
    REPLACE (
        parsed_purchase AS order_purchase_timestamp, parsed_limit AS shipping_limit_date,
        parsed_price AS price, parsed_freight AS freight_value
    )
FROM checked_sales
WHERE reject_reason IS NULL
