WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix
      ORDER BY geolocation_lat DESC, geolocation_lng DESC, geolocation_state DESC, geolocation_city DESC) AS rn
    FROM geolocations) WHERE rn = 1)
SELECT c.*, p.geolocation_lat AS customer_location_latitude, p.geolocation_lng AS customer_location_longitude
FROM (SELECT DISTINCT * FROM customers) c
LEFT JOIN p ON c.customer_zip_code_prefix = p.geolocation_zip_code_prefix
