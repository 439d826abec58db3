WITH o AS (SELECT DISTINCT * FROM order_headers),
c AS (SELECT DISTINCT * FROM customers),
s AS (
  SELECT g.geolocation_state, CAST(CAST(i.price AS DECIMAL(18,2)) * 100 AS BIGINT) AS cents
  FROM o JOIN c ON o.customer_id = c.customer_id
  JOIN geolocations g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
  JOIN order_items i ON o.order_id = i.order_id)
SELECT geolocation_state AS state,
       CAST(SUM(cents) AS DOUBLE) / 100 AS total_price,
       CAST((2 * SUM(cents) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS average_price
FROM s GROUP BY 1
