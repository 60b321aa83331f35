-- needs: staged_snapshots
-- Coins with exactly one distinct non-NULL price.
SELECT coin_id, count(*) AS rows FROM staged_snapshots
GROUP BY coin_id HAVING count(DISTINCT current_price_usd) = 1
