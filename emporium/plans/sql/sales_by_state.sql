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
s AS (SELECT g.geolocation_state, CAST(CAST(i.price AS DECIMAL(18,2)) * 100 AS BIGINT) AS cents
      FROM g JOIN order_items i ON g.order_id = i.order_id)
SELECT geolocation_state AS state,
       CAST(SUM(cents) AS DOUBLE) / 100 AS total_price,
       CAST((2 * SUM(cents) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS average_price
FROM s GROUP BY 1
