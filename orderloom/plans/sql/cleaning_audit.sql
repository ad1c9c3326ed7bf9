-- uses: checked_sales
SELECT count(*) AS input_rows,
    count(*) FILTER (reject_reason <> 'status') AS dropped_missing,
    count(*) FILTER (reject_reason = 'status') AS dropped_status,
    count(*) FILTER (reject_reason IS NULL) AS output_rows
FROM checked_sales
