WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_status IS NOT NULL),
c AS (SELECT DISTINCT customer_id, customer_state, customer_city FROM customers),
r AS (
  SELECT o.order_status, c.customer_state, c.customer_city,
         timezone('UTC', o.order_delivered_customer_date) AS u, p.payment_value
  FROM order_payments p JOIN o ON p.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id)
SELECT CAST(year(u) AS INTEGER) AS year,
       timezone('UTC', date_trunc('month', u)) AS year_month_start,
       CAST(month(u) AS INTEGER) AS month,
       order_status, customer_state, customer_city,
       COUNT(*) AS total_transactions,
       CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_payment
FROM r GROUP BY 1, 2, 3, 4, 5, 6
