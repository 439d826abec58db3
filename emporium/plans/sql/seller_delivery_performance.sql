WITH o AS (SELECT DISTINCT * FROM order_headers),
r AS (
  SELECT i.seller_id,
         CAST(CAST(i.price AS DECIMAL(18,2)) * 100 AS BIGINT) AS pc,
         date_diff('day', CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE),
                          CAST(timezone('UTC', o.order_delivered_customer_date) AS DATE)) AS d,
         CASE WHEN o.order_delivered_customer_date IS NOT NULL THEN
           CASE WHEN date_diff('day', CAST(timezone('UTC', o.order_estimated_delivery_date) AS DATE),
                                      CAST(timezone('UTC', o.order_delivered_customer_date) AS DATE)) > 0
                THEN 1 ELSE 0 END END AS late
  FROM order_items i JOIN o ON i.order_id = o.order_id)
SELECT seller_id,
       COUNT(*) AS items,
       CAST(SUM(pc) AS DOUBLE) / 100 AS total_price,
       CAST(CASE WHEN SUM(d) >= 0 THEN (200 * SUM(d) + COUNT(d)) // (2 * COUNT(d))
                 ELSE -((200 * -SUM(d) + COUNT(d)) // (2 * COUNT(d))) END AS DOUBLE) / 100 AS avg_days_to_deliver,
       CAST((200 * 100 * SUM(late) + COUNT(late)) // (2 * COUNT(late)) AS DOUBLE) / 100 AS late_share_pct
FROM r GROUP BY seller_id
