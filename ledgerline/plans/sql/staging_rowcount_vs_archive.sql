-- needs: staged_snapshots
-- Rows per day in staging against the archive, days from either side kept.
WITH a AS (SELECT ingestion_date AS d, count(*) AS c FROM staged_snapshots GROUP BY 1),
b AS (SELECT quote_date AS d, count(*) AS c FROM daily_quote_archive GROUP BY 1)
SELECT a.d AS day_a, b.d AS day_b, a.c AS count_a, b.c AS count_b, abs(a.c - b.c) AS diff_count
FROM a FULL JOIN b ON a.d = b.d
