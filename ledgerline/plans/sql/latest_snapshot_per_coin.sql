-- needs: staged_snapshots
-- Each coin's most recent staged snapshot.
SELECT coin_id, ingestion_date, current_price_usd, market_cap_usd, market_cap_rank, coin_last_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY ingestion_date DESC) AS rn
      FROM staged_snapshots)
WHERE rn = 1
