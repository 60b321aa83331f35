-- needs: staged_snapshots
-- Coins that never carry a rank.
SELECT coin_id, count(*) AS rows FROM staged_snapshots
GROUP BY coin_id HAVING count(market_cap_rank) = 0
