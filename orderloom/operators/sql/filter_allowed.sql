SELECT * FROM sales_wide WHERE order_status IN ('delivered', 'shipped')
