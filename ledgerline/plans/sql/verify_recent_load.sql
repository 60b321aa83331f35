-- All raw rows and those stamped at or after 2026-03-31 11:00 (an hour before as-of).
SELECT total_rows, recent_rows, recent_rows > 0 AS passed FROM (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE ingestion_timestamp >= TIMESTAMP '2026-03-31 11:00:00') AS recent_rows
    FROM market_raw)
