-- needs: staged_snapshots
-- Staged days that do not follow the coin's previous staged day by exactly one day.
SELECT coin_id, ingestion_date, previous_date FROM (
    SELECT coin_id, ingestion_date,
           lag(ingestion_date) OVER (PARTITION BY coin_id ORDER BY ingestion_date) AS previous_date
    FROM staged_snapshots WHERE coin_id IS NOT NULL)
WHERE previous_date IS NOT NULL AND ingestion_date <> previous_date + 1
