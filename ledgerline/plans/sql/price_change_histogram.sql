-- needs: staged_snapshots
-- Daily counts of 24-hour changes in 8 buckets of width 5 over [-20, 20), with under- and overflow.
SELECT ingestion_date,
       CAST(CASE WHEN price_change_pct_24h < -20 THEN 0 WHEN price_change_pct_24h >= 20 THEN 9
                 ELSE 1 + floor((price_change_pct_24h + 20) / 5) END AS BIGINT) AS bucket,
       count(*) AS coins
FROM staged_snapshots WHERE price_change_pct_24h IS NOT NULL
GROUP BY ALL
