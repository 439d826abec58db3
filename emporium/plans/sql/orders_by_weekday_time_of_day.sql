WITH t AS (SELECT timezone('UTC', order_purchase_timestamp) AS u FROM (SELECT DISTINCT * FROM order_headers))
SELECT strftime(u, '%a') AS day_of_week,
       CAST(dayofweek(u) + 1 AS INTEGER) AS day_number,
       CASE WHEN hour(u) * 60 + minute(u) BETWEEN 1 AND 300 THEN 'Dawn'
            WHEN hour(u) * 60 + minute(u) BETWEEN 301 AND 719 THEN 'Morning'
            WHEN hour(u) * 60 + minute(u) BETWEEN 720 AND 1080 THEN 'Afternoon'
            WHEN hour(u) * 60 + minute(u) BETWEEN 1081 AND 1439 THEN 'Night' END AS time_of_day,
       COUNT(*) AS total_orders
FROM t GROUP BY 1, 2, 3
