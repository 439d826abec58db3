WITH inst AS (
  SELECT date_trunc('second', x) AS ts FROM (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS x FROM order_headers
    UNION ALL SELECT shipping_limit_date FROM order_items
    UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM order_reviews)),
d AS (SELECT ts, CAST(dense_rank() OVER (ORDER BY ts NULLS FIRST) AS INTEGER) AS date_id
      FROM (SELECT DISTINCT ts FROM inst))
SELECT ts AS timestamp, date_id,
       CAST(yearweek(timezone('UTC', ts)) AS INTEGER) AS year_week,
       CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week_start
FROM d
