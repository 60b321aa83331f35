-- needs: staged_snapshots
-- Surrogate keys that occur more than once among the staged rows.
SELECT surrogate_key, count(*) AS rows FROM staged_snapshots
WHERE surrogate_key IS NOT NULL GROUP BY surrogate_key HAVING count(*) > 1
