WITH cells AS (
  SELECT 'marketing_leads' AS table_name, column_name, value
  FROM (SELECT mql_id, first_contact_date::VARCHAR AS first_contact_date, origin FROM marketing_leads)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (mql_id, first_contact_date, origin))
  UNION ALL
  SELECT 'closed_deals', column_name, value
  FROM (SELECT mql_id, seller_id, business_segment, business_type, won_date::VARCHAR AS won_date FROM closed_deals)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (mql_id, seller_id, business_segment, business_type, won_date))),
counted AS (SELECT table_name, column_name, value, COUNT(*) AS n FROM cells GROUP BY ALL),
sizes AS (
  SELECT 'marketing_leads' AS table_name, COUNT(*) AS row_count, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM marketing_leads)) AS repeated_rows FROM marketing_leads
  UNION ALL SELECT 'closed_deals', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM closed_deals)) FROM closed_deals)
SELECT table_name, column_name, ANY_VALUE(row_count) AS row_count, ANY_VALUE(repeated_rows) AS repeated_rows,
       COALESCE(SUM(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_count, COUNT(value) AS distinct_values,
       COUNT(value) FILTER (WHERE n > 1) AS repeated_values
FROM counted JOIN sizes USING (table_name) GROUP BY 1, 2
