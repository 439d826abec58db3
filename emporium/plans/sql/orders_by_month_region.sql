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
SELECT strftime(timezone('UTC', order_purchase_timestamp), '%Y%m') AS year_month,
       CASE WHEN geolocation_state IN ('AC','AM','AP','PA','RO','RR','TO') THEN 'North'
            WHEN geolocation_state IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Northeast'
            WHEN geolocation_state IN ('DF','GO','MS','MT') THEN 'Center-West'
            WHEN geolocation_state IN ('ES','MG','RJ','SP') THEN 'Southeast'
            WHEN geolocation_state IN ('PR','RS','SC') THEN 'South' END AS region,
       COUNT(*) AS total_orders
FROM g GROUP BY 1, 2
