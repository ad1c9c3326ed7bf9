-- Each landed record with its header's names and its own unquoted fields.
-- uses: validate_extract_headers
SELECT record_id, file_uri, accepted, names,
    [nullif(if(f LIKE ',"%', replace(f[3:-2], '""', '"'), f[2:]), '') FOR f IN pieces] AS fields,
    array_to_string(pieces, '') = ',' || record_text AND len(pieces) = len(names) AS well_formed
FROM (
    SELECT *, string_split(header_line, ',') AS names,
        regexp_extract_all(',' || record_text, ',("([^"]|"")*"|[^",]*)') AS pieces
    FROM extract_records
)
JOIN validate_extract_headers USING (file_uri, header_line)
