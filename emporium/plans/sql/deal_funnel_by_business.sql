WITH deals AS (SELECT DISTINCT * FROM closed_deals),
groups AS (
  SELECT 'business_type' AS grouped_by, COALESCE(business_type, 'Unknown') AS group_name, seller_id FROM deals
  UNION ALL SELECT 'business_segment', COALESCE(business_segment, 'Unknown'), seller_id FROM deals),
sales AS (
  SELECT grouped_by, group_name, COUNT(DISTINCT g.seller_id) AS selling_sellers, COUNT(DISTINCT order_id) AS orders,
         SUM(price::DECIMAL(28,10)) AS revenue
  FROM (SELECT DISTINCT * FROM groups) g JOIN order_items i ON g.seller_id = i.seller_id GROUP BY 1, 2)
SELECT g.grouped_by, g.group_name, COUNT(*) AS deals, COALESCE(ANY_VALUE(s.selling_sellers), 0) AS selling_sellers,
       COALESCE(ANY_VALUE(s.orders), 0) AS orders, COALESCE(ANY_VALUE(ROUND(s.revenue, 2)), 0)::DECIMAL(18,2) AS revenue
FROM groups g LEFT JOIN sales s ON g.grouped_by = s.grouped_by AND g.group_name = s.group_name GROUP BY 1, 2
