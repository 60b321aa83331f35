-- Raw rows that occur more than once, identical in every column.
SELECT ingestion_timestamp, source_api, raw_payload, count(*) AS copies
FROM market_raw GROUP BY 1, 2, 3 HAVING count(*) > 1
