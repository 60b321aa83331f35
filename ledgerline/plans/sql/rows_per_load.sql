-- Raw rows per (ingestion_timestamp, source_api).
SELECT ingestion_timestamp, source_api, count(*) AS rows FROM market_raw GROUP BY 1, 2
