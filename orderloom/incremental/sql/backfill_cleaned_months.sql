-- uses: kept_sales, checked_increments
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
    count(*) FILTER (fate <> 'added') AS rows_before,
    count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate = 'added') AS rows_added,
    count(*) FILTER (fate <> 'removed') AS rows_after,
    bool_or(fate <> 'kept') AS rewritten
FROM (
    SELECT order_purchase_timestamp,
        if(order_id IN (SELECT order_id FROM sales_increments), 'removed', 'kept') AS fate
    FROM kept_sales
    UNION ALL
    SELECT order_purchase_timestamp, 'added'
    FROM checked_increments
    QUALIFY outcome = 'kept' AND exported_at = max(exported_at) OVER (PARTITION BY order_id)
)
GROUP BY ALL
