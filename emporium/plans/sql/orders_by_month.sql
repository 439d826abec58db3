SELECT strftime(timezone('UTC', order_purchase_timestamp), '%Y%m') AS year_month, COUNT(*) AS total_orders
FROM (SELECT DISTINCT * FROM order_headers)
GROUP BY 1
