WITH shares AS (
    SELECT batch_id, column_name, cell, count(*) AS n,
        n / sum(n) OVER (PARTITION BY batch_id, column_name) AS part
    FROM (
        SELECT batch_id, order_status, payment_type, customer_state, seller_state,
            product_category_name, review_score::VARCHAR AS review_score,
            classes[1] AS price, classes[2] AS freight_value
        FROM (
            SELECT *, list_transform([price, freight_value], lambda text: CASE
                WHEN text !~ '^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *$'
                    THEN 'unreadable'
                WHEN isnan(text::DOUBLE) THEN 'NaN'
                WHEN isinf(text::DOUBLE) THEN 'infinite'
                WHEN text::DOUBLE <= 0 THEN 'sign ' || sign(text::DOUBLE)
                ELSE floor(log2(text::DOUBLE))::VARCHAR
            END) AS classes
            FROM (FROM sales_wide UNION ALL BY NAME FROM sales_increments)
        )
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE batch_id)))
    GROUP BY batch_id, column_name, cell
)
SELECT b.batch_id, b.column_name, sum(b.n)::BIGINT AS row_count,
    sum(if(e.n IS NULL, b.n, 0))::BIGINT AS unseen_rows,
    1 - sum(least(b.part, coalesce(e.part, 0))) AS drift
FROM shares AS b
LEFT JOIN shares AS e
    ON e.batch_id IS NULL AND e.column_name = b.column_name AND e.cell IS NOT DISTINCT FROM b.cell
WHERE b.batch_id IS NOT NULL
GROUP BY b.batch_id, b.column_name
