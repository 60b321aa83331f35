-- needs: staged_snapshots
-- Calendar days inside each coin's staged period without a snapshot.
WITH s AS (SELECT coin_id, ingestion_date FROM staged_snapshots WHERE coin_id IS NOT NULL),
span AS (SELECT coin_id, min(ingestion_date) AS lo, max(ingestion_date) AS hi FROM s GROUP BY 1),
cal AS (SELECT CAST(range AS DATE) AS d FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 DAY))
SELECT span.coin_id, cal.d AS missing_date
FROM span JOIN cal ON cal.d BETWEEN span.lo AND span.hi
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.coin_id = span.coin_id AND s.ingestion_date = cal.d)
