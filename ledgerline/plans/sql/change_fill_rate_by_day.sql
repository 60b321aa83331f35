-- needs: staged_snapshots
-- Days whose share of rows with a 24-hour change is outside [0.99, 1].
SELECT ingestion_date, not_null_proportion FROM (
    SELECT ingestion_date, count(price_change_pct_24h) / count(*) AS not_null_proportion
    FROM staged_snapshots GROUP BY ingestion_date)
WHERE not_null_proportion < 0.99 OR not_null_proportion > 1
