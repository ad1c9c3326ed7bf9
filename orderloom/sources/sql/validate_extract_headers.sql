SELECT file_uri, header_line, regexp_replace(file_uri, '^s3://', 's3a://') AS read_uri,
    record_count,
    coalesce(array_to_string(list_sort([n FOR n IN needed IF n NOT IN names]), ','), '')
        AS missing_columns,
    coalesce(
        array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN needed])), ','), ''
    ) AS extra_columns,
    coalesce(array_to_string(list_sort(repeated), ','), '') AS repeated_columns,
    list_has_all(names, needed) AND NOT list_has_any(repeated, needed) AS accepted
FROM (
    SELECT *,
        [n FOR n IN list_distinct(names) IF len([m FOR m IN names IF m = n]) > 1] AS repeated,
        (SELECT list(column_name) FROM (DESCRIBE sales_wide)) AS needed
    FROM (
        SELECT file_uri, header_line, string_split(header_line, ',') AS names,
            count(*) AS record_count
        FROM extract_records
        GROUP BY ALL
    )
)
