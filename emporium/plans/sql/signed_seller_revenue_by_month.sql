WITH l AS (SELECT DISTINCT mql_id, timezone('UTC', first_contact_date) AS contact FROM marketing_leads),
d AS (SELECT d.*, timezone('UTC', won_date) AS won, l.mql_id IS NOT NULL AS led, contact
      FROM (SELECT DISTINCT * FROM closed_deals) d LEFT JOIN l ON d.mql_id = l.mql_id),
s AS (SELECT timezone('UTC', order_purchase_timestamp) AS bought, price::DECIMAL(28,10) AS price
      FROM order_items i JOIN (SELECT DISTINCT * FROM order_headers) o ON i.order_id = o.order_id
      WHERE seller_id IN (SELECT seller_id FROM closed_deals)),
e AS (SELECT contact AS t FROM l UNION ALL SELECT won FROM d UNION ALL SELECT bought FROM s),
m AS (SELECT unnest(generate_series(date_trunc('month', MIN(t))::TIMESTAMP, date_trunc('month', MAX(t))::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM e)
SELECT strftime(month, '%Y%m') AS year_month,
       (SELECT COUNT(*) FROM l WHERE date_trunc('month', contact) = month) AS leads,
       (SELECT COUNT(*) FROM d WHERE date_trunc('month', won) = month) AS deals,
       (SELECT AVG(date_diff('day', contact::DATE, won::DATE)) FROM d WHERE led AND date_trunc('month', won) = month) AS avg_days_to_close,
       (SELECT COUNT(*) FROM d WHERE led AND date_trunc('month', won) <= month)
         / NULLIF((SELECT COUNT(*) FROM l WHERE date_trunc('month', contact) <= month), 0) AS conversion_rate,
       (SELECT COUNT(*) FROM s WHERE date_trunc('month', bought) = month) AS sales,
       (SELECT COALESCE(ROUND(SUM(price), 2), 0)::DECIMAL(18,2) FROM s WHERE date_trunc('month', bought) = month) AS revenue,
       (SELECT COALESCE(ROUND(SUM(price), 2), 0)::DECIMAL(18,2) FROM s WHERE date_trunc('month', bought) <= month) AS accumulated_revenue
FROM m
