WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_status IS NOT NULL),
c AS (SELECT DISTINCT customer_id, customer_state, customer_city FROM customers),
r AS (
  SELECT i.order_id, o.order_status, c.customer_state, c.customer_city,
         timezone('UTC', o.order_delivered_customer_date) AS u,
         CAST(CAST(i.price AS DECIMAL(18,2)) * 100 AS BIGINT) AS pc,
         CAST(CAST(i.freight_value AS DECIMAL(18,2)) * 100 AS BIGINT) AS fc,
         date_diff('day', CAST(timezone('UTC', o.order_estimated_delivery_date) AS DATE),
                          CAST(timezone('UTC', o.order_delivered_customer_date) AS DATE)) AS delay,
         date_diff('day', CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE),
                          CAST(timezone('UTC', o.order_delivered_customer_date) AS DATE)) AS dd
  FROM order_items i JOIN o ON i.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
  WHERE i.shipping_limit_date IS NOT NULL)
SELECT CAST(year(u) AS INTEGER) AS year,
       CAST(year(u) * 100 + month(u) AS INTEGER) AS year_month,
       CAST(month(u) AS INTEGER) AS month,
       CAST(CAST(year(u) AS VARCHAR) || CAST(weekofyear(u) AS VARCHAR) AS INTEGER) AS year_week,
       CASE WHEN hour(u) * 60 + minute(u) BETWEEN 1 AND 300 THEN 'Dawn'
            WHEN hour(u) * 60 + minute(u) BETWEEN 301 AND 719 THEN 'Morning'
            WHEN hour(u) * 60 + minute(u) BETWEEN 720 AND 1080 THEN 'Afternoon'
            WHEN hour(u) * 60 + minute(u) BETWEEN 1081 AND 1439 THEN 'Night' END AS time_of_day,
       order_status, customer_state, customer_city,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(pc) AS DOUBLE) / 100 AS total_amount,
       CAST((2 * SUM(fc) + COUNT(fc)) // (2 * COUNT(fc)) AS DOUBLE) / 100 AS avg_freight,
       CASE WHEN SUM(delay) < 0 THEN 0.0
            ELSE CAST((200 * SUM(delay) + COUNT(delay)) // (2 * COUNT(delay)) AS DOUBLE) / 100 END AS avg_days_delivery_delay,
       CAST(CASE WHEN SUM(dd) >= 0 THEN (200 * SUM(dd) + COUNT(dd)) // (2 * COUNT(dd))
                 ELSE -((200 * -SUM(dd) + COUNT(dd)) // (2 * COUNT(dd))) END AS DOUBLE) / 100 AS avg_days_to_deliver
FROM r GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
