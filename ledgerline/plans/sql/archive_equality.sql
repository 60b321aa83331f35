-- needs: staged_snapshots
-- Distinct (coin_id, quote_date, rank) rows on one side only, staging up to 2026-03-16 against the archive.
WITH a AS (SELECT coin_id, ingestion_date AS quote_date, market_cap_rank AS rank
           FROM staged_snapshots WHERE ingestion_date <= DATE '2026-03-16'),
b AS (SELECT coin_id, quote_date, CAST(rank AS BIGINT) AS rank FROM daily_quote_archive)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
