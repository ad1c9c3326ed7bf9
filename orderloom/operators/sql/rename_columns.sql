SELECT * RENAME (
    order_purchase_timestamp AS order_date, price AS sales_price, order_status AS status
)
FROM sales_wide
