WITH leads AS (SELECT DISTINCT * FROM marketing_leads), deals AS (SELECT DISTINCT * FROM closed_deals),
groups AS (
  SELECT COALESCE(origin, 'Unknown') AS origin, strftime(timezone('UTC', first_contact_date), '%Y%m') AS contact_month,
         d.seller_id, d.mql_id AS deal, date_diff('day', timezone('UTC', first_contact_date), timezone('UTC', won_date)) AS days
  FROM leads l LEFT JOIN deals d ON l.mql_id = d.mql_id),
sales AS (
  SELECT origin, contact_month, COUNT(DISTINCT g.seller_id) AS selling_sellers, SUM(price::DECIMAL(28,10)) AS revenue
  FROM (SELECT DISTINCT origin, contact_month, seller_id FROM groups) g JOIN order_items i ON g.seller_id = i.seller_id GROUP BY 1, 2)
SELECT g.origin, g.contact_month, COUNT(*) AS leads, COUNT(deal) AS deals, COUNT(deal)::DOUBLE / COUNT(*) AS conversion_rate,
       AVG(days) AS avg_days_to_close, COALESCE(ANY_VALUE(s.selling_sellers), 0) AS selling_sellers,
       COALESCE(ANY_VALUE(ROUND(s.revenue, 2)), 0)::DECIMAL(18,2) AS revenue
FROM groups g LEFT JOIN sales s ON g.origin = s.origin AND g.contact_month = s.contact_month GROUP BY 1, 2
