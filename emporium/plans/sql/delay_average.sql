SELECT CAST(AVG(d) AS DOUBLE) AS avg_days_delay
FROM (SELECT date_diff('day', CAST(timezone('UTC', order_estimated_delivery_date) AS DATE), CAST(timezone('UTC', order_delivered_customer_date) AS DATE)) AS d FROM (SELECT DISTINCT * FROM order_headers)) WHERE d > 0
