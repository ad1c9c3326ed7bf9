-- uses: kept_sales, kept_increments
SELECT step_no, save_mode, save_mode = 'error' AS refused,
    extracts * (SELECT count(*) FROM kept_sales)
        + increments * (SELECT count(*) FROM kept_increments) AS row_count
FROM (
    VALUES (1, 'overwrite', 1, 0), (2, 'append', 1, 1), (3, 'ignore', 1, 1),
        (4, 'error', 1, 1), (5, 'overwrite', 0, 1)
) AS steps (step_no, save_mode, extracts, increments)
