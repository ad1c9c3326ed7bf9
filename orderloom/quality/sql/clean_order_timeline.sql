-- uses: table_orders
SELECT order_id, fault, micros / 36e8 AS hours_early
FROM (
    SELECT order_id,
        epoch_us(order_purchase_timestamp) - epoch_us(order_approved_at)
            AS approval_before_purchase,
        epoch_us(order_approved_at) - epoch_us(order_delivered_carrier_date)
            AS handover_before_approval,
        epoch_us(order_delivered_carrier_date) - epoch_us(order_delivered_customer_date)
            AS delivery_before_handover,
        epoch_us(order_purchase_timestamp) - epoch_us(order_delivered_customer_date)
            AS delivery_before_purchase
    FROM table_orders
) UNPIVOT (micros FOR fault IN (COLUMNS('_before_')))
WHERE micros > 0
UNION ALL
SELECT order_id, 'delivered_without_date', NULL
FROM table_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
