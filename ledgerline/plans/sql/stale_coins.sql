-- needs: staged_snapshots
-- Coins whose newest update is older than 2026-04-01 minus two days.
SELECT coin_id, max(coin_last_updated_at) AS most_recent,
       TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 2 DAY AS threshold
FROM staged_snapshots GROUP BY coin_id
HAVING max(coin_last_updated_at) < TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 2 DAY
