-- needs: staged_snapshots
-- Staged snapshots from March on whose coin has no active profile.
SELECT coin_id, ingestion_date FROM staged_snapshots s
WHERE ingestion_date >= DATE '2026-03-01' AND coin_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM coin_profiles p WHERE p.is_active AND p.coin_id = s.coin_id)
