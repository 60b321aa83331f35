-- needs: staged_snapshots
-- Per staged day, rank positions 1 to 100 that no coin holds.
WITH days AS (SELECT DISTINCT ingestion_date FROM staged_snapshots WHERE ingestion_date IS NOT NULL),
pos AS (SELECT CAST(range AS BIGINT) AS r FROM range(1, 101))
SELECT d.ingestion_date, p.r AS missing_rank FROM days d CROSS JOIN pos p
WHERE NOT EXISTS (SELECT 1 FROM staged_snapshots s
                  WHERE s.ingestion_date = d.ingestion_date AND s.market_cap_rank = p.r)
