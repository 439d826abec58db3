WITH o AS (
  SELECT order_id,
         date_diff('day', CAST(timezone('UTC', order_estimated_delivery_date) AS DATE),
                          CAST(timezone('UTC', order_delivered_customer_date) AS DATE)) AS d
  FROM (SELECT DISTINCT * FROM order_headers) WHERE order_delivered_customer_date IS NOT NULL),
r AS (
  SELECT CASE WHEN o.d < 0 THEN 'early' WHEN o.d = 0 THEN 'on time' WHEN o.d <= 3 THEN '1-3 days late'
              WHEN o.d <= 7 THEN '4-7 days late' ELSE '8+ days late' END AS delay_bucket,
         CAST(CAST(v.review_score AS DECIMAL(18,2)) * 100 AS BIGINT) AS sc
  FROM order_reviews v JOIN o ON v.order_id = o.order_id)
SELECT delay_bucket, COUNT(*) AS reviews,
       CAST((2 * SUM(sc) + COUNT(sc)) // (2 * COUNT(sc)) AS DOUBLE) / 100 AS avg_review_score
FROM r GROUP BY 1
