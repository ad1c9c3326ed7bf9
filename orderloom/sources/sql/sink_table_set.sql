-- uses: table_counts, table_order_customer
SELECT table_name, row_count FROM table_counts
UNION ALL
SELECT 'order_customer', count(*) FROM table_order_customer
