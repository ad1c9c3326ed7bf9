-- Adding zero turns -0.0 into 0.0, which is the same value.
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    if(column_type = 'VARCHAR', coalesce(sum(n) FILTER (cell ~ '^ *$'), 0), NULL)::BIGINT
        AS blank_count,
    if(column_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_length
FROM (DESCRIBE sales_wide)
LEFT JOIN (
    SELECT column_name, cell, count(*) AS n
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (payment_value + 0 AS payment_value) FROM sales_wide)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
) USING (column_name)
GROUP BY column_name, column_type
