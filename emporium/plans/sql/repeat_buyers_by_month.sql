WITH bought AS (
  SELECT c.customer_unique_id AS buyer, strftime(timezone('UTC', o.order_purchase_timestamp), '%Y%m') AS year_month,
         ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp) AS nth
  FROM (SELECT DISTINCT * FROM order_headers) o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id)
SELECT year_month, COUNT(*) FILTER (WHERE nth = 1) AS first_time_buyers,
       COUNT(DISTINCT buyer) FILTER (WHERE nth > 1) AS repeat_buyers
FROM bought GROUP BY 1
