WITH p AS (
  SELECT geolocation_zip_code_prefix AS zip, max((geolocation_lat, geolocation_lng)) AS point FROM geolocations GROUP BY 1),
c AS (SELECT c.*, radians(point[1]) AS c_lat, radians(point[2]) AS c_lng
      FROM (SELECT DISTINCT * FROM customers) c LEFT JOIN p ON customer_zip_code_prefix = zip),
s AS (SELECT s.*, radians(point[1]) AS s_lat, radians(point[2]) AS s_lng
      FROM (SELECT DISTINCT * FROM sellers) s LEFT JOIN p
        ON CASE WHEN regexp_full_match(seller_zip_code_prefix, '\s*[0-9]+\s*') THEN TRY_CAST(trim(seller_zip_code_prefix) AS INTEGER) END = zip),
r AS (
  SELECT seller_state, customer_state, freight_value,
         date_diff('day', timezone('UTC', order_purchase_timestamp)::DATE, timezone('UTC', order_delivered_customer_date)::DATE) AS days,
         (1 - cos(c_lat - s_lat)) / 2 + cos(c_lat) * cos(s_lat) * (1 - cos(c_lng - s_lng)) / 2 AS h
  FROM order_items i JOIN (SELECT DISTINCT * FROM order_headers) o ON i.order_id = o.order_id
  JOIN c ON o.customer_id = c.customer_id JOIN s ON i.seller_id = s.seller_id)
SELECT seller_state, customer_state, COUNT(*) AS items, COUNT(h) AS located_items,
       AVG(CASE WHEN h IS NOT NULL THEN 2 * 6371 * atan2(sqrt(greatest(0, h)), sqrt(greatest(0, 1 - h))) END) AS avg_distance_km,
       AVG(freight_value) AS avg_freight, AVG(days) AS avg_days_to_deliver
FROM r GROUP BY 1, 2
