WITH o AS (SELECT DISTINCT * FROM order_headers),
t AS (SELECT *, timezone('UTC', order_purchase_timestamp) AS p FROM o)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       strftime(p, '%Y') AS year,
       strftime(p, '%Y%m') AS year_month,
       strftime(p, '%a') AS day_of_week,
       CASE WHEN hour(p) * 60 + minute(p) BETWEEN 1 AND 300 THEN 'Dawn'
            WHEN hour(p) * 60 + minute(p) BETWEEN 301 AND 719 THEN 'Morning'
            WHEN hour(p) * 60 + minute(p) BETWEEN 720 AND 1080 THEN 'Afternoon'
            WHEN hour(p) * 60 + minute(p) BETWEEN 1081 AND 1439 THEN 'Night' END AS time_of_day
FROM t
