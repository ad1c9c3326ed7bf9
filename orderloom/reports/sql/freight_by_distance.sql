-- uses: sold_items, geolocation_coordinates
SELECT coalesce(floor(km / 250) * 250, -1)::INT AS band_km, count(*) AS item_count,
    avg(km) AS avg_km, coalesce(sum(freight), 0)::DECIMAL(28, 2) AS freight_total,
    avg(freight)::DOUBLE AS avg_freight
FROM (
    SELECT freight,
        sin(radians(c.lat - s.lat) / 2) ^ 2
            + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ^ 2
            AS haversine,
        2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS km
    FROM sold_items
    LEFT JOIN geolocation_coordinates AS s ON s.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN geolocation_coordinates AS c ON c.zip_code_prefix = customer_zip_code_prefix
)
GROUP BY ALL
