WITH c AS (SELECT DISTINCT crawl_timestamp FROM postings),
r AS (
  SELECT CAST(dense_rank() OVER (ORDER BY crawl_timestamp NULLS FIRST) AS INTEGER) AS id,
         COALESCE(try_strptime(crawl_timestamp, '%Y-%m-%d %H:%M:%S %z'),
                  timezone('UTC', try_strptime(crawl_timestamp, '%Y-%m-%d %H:%M:%S'))) AS ts
  FROM c),
u AS (SELECT id, ts, timezone('UTC', ts) AS u FROM r)
SELECT id,
       CAST(year(u) AS INTEGER) AS year, CAST(month(u) AS INTEGER) AS month, CAST(day(u) AS INTEGER) AS day,
       CAST(hour(u) AS INTEGER) AS hour, CAST(minute(u) AS INTEGER) AS minute,
       CASE WHEN u IS NOT NULL THEN 'UTC' END AS timezone,
       strftime(u, '%a') AS day_name, strftime(u, '%b') AS month_name,
       CAST(weekofyear(u) AS INTEGER) AS year_week, CAST(quarter(u) AS INTEGER) AS quarter
FROM u
