WITH o AS (SELECT DISTINCT * FROM order_headers),
c AS (SELECT DISTINCT * FROM customers),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix
      ORDER BY geolocation_lat DESC, geolocation_lng DESC, geolocation_state DESC, geolocation_city DESC) AS rn
    FROM geolocations) WHERE rn = 1),
g AS (
  SELECT o.*, p.geolocation_state, p.geolocation_city
  FROM o JOIN c ON o.customer_id = c.customer_id
  JOIN p ON c.customer_zip_code_prefix = p.geolocation_zip_code_prefix)
SELECT geolocation_state, AVG(i.freight_value) AS average_freight_paid
FROM g JOIN order_items i ON g.order_id = i.order_id
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 5
