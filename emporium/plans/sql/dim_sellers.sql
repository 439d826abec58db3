WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix
      ORDER BY geolocation_lat DESC, geolocation_lng DESC, geolocation_state DESC, geolocation_city DESC) AS rn
    FROM geolocations) WHERE rn = 1),
s AS (
  SELECT *, CASE WHEN regexp_full_match(seller_zip_code_prefix, '\s*[0-9]+\s*')
                 THEN TRY_CAST(trim(seller_zip_code_prefix) AS INTEGER) END AS zip
  FROM (SELECT DISTINCT * FROM sellers))
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       p.geolocation_lat AS seller_location_latitude, p.geolocation_lng AS seller_location_longitude
FROM s LEFT JOIN p ON s.zip = p.geolocation_zip_code_prefix
