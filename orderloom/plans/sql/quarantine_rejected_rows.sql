-- uses: checked_sales
SELECT order_id, order_item_id, customer_id, order_purchase_timestamp, price, order_status,
    reject_reason
FROM checked_sales
WHERE reject_reason IS NOT NULL
