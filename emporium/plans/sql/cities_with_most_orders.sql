WITH points AS (
  SELECT DISTINCT ON (geolocation_zip_code_prefix) * FROM geolocations
  ORDER BY geolocation_zip_code_prefix, geolocation_lat DESC, geolocation_lng DESC, geolocation_state DESC, geolocation_city DESC)
SELECT strip_accents(geolocation_city) AS geolocation_city, COUNT(*) AS total_orders
FROM (SELECT DISTINCT * FROM order_headers) o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
JOIN points p ON c.customer_zip_code_prefix = p.geolocation_zip_code_prefix
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
