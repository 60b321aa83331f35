-- needs: staged_snapshots
-- Staged coin-days whose rank differs NULL-safely from the archived rank of that day.
SELECT s.coin_id, s.ingestion_date AS report_date, s.market_cap_rank AS actual,
       CAST(a.rank AS BIGINT) AS expected
FROM staged_snapshots s
JOIN daily_quote_archive a ON s.coin_id = a.coin_id AND a.quote_date = s.ingestion_date
WHERE s.market_cap_rank IS DISTINCT FROM CAST(a.rank AS BIGINT)
