-- uses: checked_sales
SELECT order_id, order_item_id, parsed_purchase AS order_date, parsed_limit AS shipping_limit_date
FROM checked_sales
