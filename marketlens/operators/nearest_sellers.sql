-- nearest_sellers: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, place AS (SELECT * FROM zip_geo WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL),
far AS (
    SELECT b.zip, m.seller_id,
           2 * 6371.0 * asin(least(1.0, sqrt(sin((radians(s.geolocation_lat) - radians(p.geolocation_lat)) / 2) ** 2
               + cos(radians(p.geolocation_lat)) * cos(radians(s.geolocation_lat)) * sin((radians(s.geolocation_lng) - radians(p.geolocation_lng)) / 2) ** 2))) AS distance_km
    FROM (SELECT DISTINCT customer_zip_code_prefix AS zip FROM buyers) b JOIN place p ON p.geolocation_zip_code_prefix = b.zip
    CROSS JOIN merchants m JOIN place s ON s.geolocation_zip_code_prefix = m.seller_zip_code_prefix)
SELECT zip AS customer_zip_code_prefix, CAST(row_number() OVER (PARTITION BY zip ORDER BY distance_km, seller_id) AS INTEGER) AS rank, seller_id, distance_km
FROM far QUALIFY rank <= 5
