-- uses: checked_sales
SELECT entity_type, entity_id, count(*) FILTER (reject_reason <> 'status') AS dropped_missing,
    count(*) FILTER (reject_reason = 'status') AS dropped_status
FROM (
    SELECT reject_reason, unnest(['order', 'customer', 'seller', 'product']) AS entity_type,
        unnest([order_id, customer_unique_id, seller_id, product_id]) AS entity_id
    FROM checked_sales
)
WHERE entity_id IS NOT NULL
GROUP BY entity_type, entity_id
HAVING count(reject_reason) = count(*)
