WITH b AS (SELECT DISTINCT brand FROM postings),
r AS (SELECT CAST(dense_rank() OVER (ORDER BY brand NULLS FIRST) AS INTEGER) AS brand_id, brand FROM b)
SELECT CAST(brand_id - 1 AS BIGINT) AS id, brand_id, brand FROM r
