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
  JOIN p ON c.customer_zip_code_prefix = p.geolocation_zip_code_prefix),
r AS (SELECT geolocation_state, CAST(CASE WHEN SUM(d) >= 0 THEN (200 * SUM(d) + COUNT(d)) // (2 * COUNT(d)) ELSE -((200 * -SUM(d) + COUNT(d)) // (2 * COUNT(d))) END AS DOUBLE) / 100 AS avg_days_delay
      FROM (SELECT geolocation_state, date_diff('day', CAST(timezone('UTC', order_estimated_delivery_date) AS DATE), CAST(timezone('UTC', order_delivered_customer_date) AS DATE)) AS d FROM g) WHERE d > 0
      GROUP BY 1)
SELECT * FROM r ORDER BY avg_days_delay DESC, geolocation_state ASC LIMIT 5
