-- uses: split_records, parse_extract_records
SELECT file_uri, count(*) AS record_count,
    count(*) FILTER (NOT accepted) AS refused_records,
    count(*) FILTER (accepted AND NOT well_formed) AS malformed_records,
    count(*) FILTER (NOT complete) AS dropped_missing,
    count(*) FILTER (complete AND NOT is_sale) AS dropped_status,
    count(*) FILTER (complete AND is_sale) AS kept_records
FROM split_records
LEFT JOIN (
    SELECT record_id,
        coalesce(
            order_id IS NOT NULL AND customer_id IS NOT NULL
            AND order_purchase_timestamp ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
            AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            AND price ~ '^ *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity) *$',
            false
        ) AS complete,
        coalesce(order_status IN ('delivered', 'shipped'), false) AS is_sale
    FROM parse_extract_records
) USING (record_id)
GROUP BY file_uri
