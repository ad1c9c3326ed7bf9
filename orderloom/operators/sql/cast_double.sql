-- uses: checked_sales
SELECT order_id, order_item_id, parsed_price AS sales_price, parsed_freight AS freight_value
FROM checked_sales
