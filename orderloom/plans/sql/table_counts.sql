-- uses: normalize_tables
SELECT table_name, written_rows AS row_count FROM normalize_tables
