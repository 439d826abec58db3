SELECT DISTINCT * FROM order_headers WHERE order_delivered_customer_date IS NULL
