SELECT CAST(AVG(date_diff('day', CAST(timezone('UTC', order_purchase_timestamp) AS DATE), CAST(timezone('UTC', order_delivered_customer_date) AS DATE))) AS DOUBLE) AS avg_time_to_deliver
FROM (SELECT DISTINCT * FROM order_headers)
