-- Storing and reading a table changes none of its rows.
-- uses: table_orders
SELECT * FROM table_orders
