-- needs: staged_snapshots
-- Per day, staging rows against raw rows; the delta is the excess, 1 if equal, else 0.
WITH a AS (SELECT ingestion_date AS d, count(*) AS c FROM staged_snapshots GROUP BY 1),
b AS (SELECT CAST(ingestion_timestamp AS DATE) AS d, count(*) AS c FROM market_raw GROUP BY 1)
SELECT a.d AS day_a, b.d AS day_b, a.c AS count_our_model, b.c AS count_comparison_model,
       CAST(CASE WHEN a.c > b.c THEN a.c - b.c WHEN a.c = b.c THEN 1 WHEN a.c < b.c THEN 0 END AS BIGINT) AS row_count_delta
FROM a FULL JOIN b ON a.d = b.d
