SELECT strftime(timezone('UTC', o.order_purchase_timestamp), '%Y%m') AS year_month,
       CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_payment
FROM (SELECT DISTINCT * FROM order_headers) o JOIN order_payments p ON o.order_id = p.order_id
GROUP BY 1
