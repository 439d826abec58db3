WITH inst AS (
  SELECT date_trunc('second', x) AS ts FROM (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS x FROM order_headers
    UNION ALL SELECT shipping_limit_date FROM order_items
    UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM order_reviews)),
d AS (SELECT ts, CAST(dense_rank() OVER (ORDER BY ts NULLS FIRST) AS INTEGER) AS date_id
      FROM (SELECT DISTINCT ts FROM inst)),
t AS (SELECT *, timezone('UTC', ts) AS u FROM d)
SELECT ts AS timestamp, date_id,
       CAST(year(u) AS INTEGER) AS year,
       CAST(epoch(ts) AS BIGINT) AS unix_timestamp,
       CAST(quarter(u) AS INTEGER) AS quarter,
       'Q' || CAST(quarter(u) AS VARCHAR) AS quarter_name,
       CAST(month(u) AS INTEGER) AS month,
       strftime(u, '%b') AS month_name,
       CAST(year(u) * 100 + month(u) AS INTEGER) AS year_month,
       timezone('UTC', date_trunc('month', u)) AS year_month_start,
       CAST(CAST(year(u) AS VARCHAR) || CAST(weekofyear(u) AS VARCHAR) AS INTEGER) AS year_week,
       CASE WHEN isodow(u) = 7 THEN CAST(u AS DATE) + 1 ELSE CAST(u AS DATE) - CAST(isodow(u) - 1 AS INTEGER) END AS week_start,
       strftime(u, '%a') AS week_day_name,
       CASE WHEN isodow(u) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS week_day_type,
       CASE WHEN ts IS NOT NULL THEN 'UTC' END AS timezone,
       CASE WHEN hour(u) * 60 + minute(u) BETWEEN 1 AND 300 THEN 'Dawn'
            WHEN hour(u) * 60 + minute(u) BETWEEN 301 AND 719 THEN 'Morning'
            WHEN hour(u) * 60 + minute(u) BETWEEN 720 AND 1080 THEN 'Afternoon'
            WHEN hour(u) * 60 + minute(u) BETWEEN 1081 AND 1439 THEN 'Night' END AS time_of_day
FROM t
