-- uses: clean_sales, rebuilt_sales
WITH wide AS (
    SELECT * EXCLUDE (side), bit_or(side) AS sides
    FROM (
        SELECT *, 1 AS side FROM clean_sales
        UNION ALL BY NAME
        SELECT *, 2 AS side FROM rebuilt_sales
    )
    GROUP BY ALL
),
one_sided AS (
    SELECT DISTINCT order_id, column_name
    FROM (SELECT COLUMNS(*)::VARCHAR FROM wide)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (order_id, sides))))
    GROUP BY order_id, column_name, cell
    HAVING bit_or(sides::INT) <> 3
)
SELECT order_id, count(*) FILTER (sides <> 2) AS cleaned_rows,
    count(*) FILTER (sides <> 1) AS rebuilt_rows, count(*) FILTER (sides = 1) AS lost_rows,
    count(*) FILTER (sides = 2) AS invented_rows, coalesce(names, '') AS differing_columns
FROM wide
LEFT JOIN (
    SELECT order_id, string_agg(column_name, ',' ORDER BY column_no) AS names
    FROM one_sided
    JOIN (SELECT column_name, row_number() OVER () AS column_no FROM (DESCRIBE FROM wide))
        USING (column_name)
    GROUP BY order_id
) USING (order_id)
GROUP BY order_id, names
HAVING lost_rows + invented_rows > 0
