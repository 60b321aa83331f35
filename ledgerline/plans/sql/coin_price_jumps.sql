-- needs: staged_snapshots
-- Staged days whose price moved more than 50 percent from the coin's previous staged day.
WITH p AS (
    SELECT coin_id, ingestion_date, current_price_usd,
           lag(ingestion_date) OVER (PARTITION BY coin_id ORDER BY ingestion_date) AS previous_date,
           lag(current_price_usd) OVER (PARTITION BY coin_id ORDER BY ingestion_date) AS previous_price_usd
    FROM staged_snapshots WHERE coin_id IS NOT NULL
)
SELECT coin_id, ingestion_date, previous_date, previous_price_usd, current_price_usd,
       (current_price_usd - previous_price_usd) / NULLIF(abs(previous_price_usd), 0) * 100 AS change_pct
FROM p
WHERE abs((current_price_usd - previous_price_usd) / NULLIF(abs(previous_price_usd), 0) * 100) > 50
