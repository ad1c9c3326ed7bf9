SELECT count(*) AS row_count FROM sales_wide
