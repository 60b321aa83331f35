-- needs: staged_snapshots
-- Snapshots whose price is outside the day's low-high band; unknown passes.
SELECT surrogate_key, coin_id, ingestion_date, current_price_usd, low_24h_usd, high_24h_usd
FROM staged_snapshots
WHERE NOT (low_24h_usd <= current_price_usd AND current_price_usd <= high_24h_usd)
