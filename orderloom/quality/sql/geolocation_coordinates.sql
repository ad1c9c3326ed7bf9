-- uses: kept_sales
SELECT zip_code_prefix, count(lat) AS point_count, median(lat) AS lat, median(lng) AS lng
FROM (
    SELECT DISTINCT unnest([customer_zip_code_prefix, seller_zip_code_prefix]) AS zip_code_prefix
    FROM kept_sales
)
LEFT JOIN (
    SELECT DISTINCT zip_code_prefix, lat, lng
    FROM zip_points
    WHERE abs(lat) <= 90 AND abs(lng) <= 180
) USING (zip_code_prefix)
WHERE zip_code_prefix IS NOT NULL
GROUP BY zip_code_prefix
