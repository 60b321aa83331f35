-- Age of the newest raw load at 2026-04-01 12:00, graded warn after 24 h and error after 48 h.
SELECT newest_load, age_seconds,
       CASE WHEN newest_load IS NULL THEN 'error' WHEN age_seconds > 172800 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT max(ingestion_timestamp) AS newest_load,
           CAST(trunc((epoch_us(TIMESTAMP '2026-04-01 12:00:00') - epoch_us(max(ingestion_timestamp))) / 1000000) AS BIGINT) AS age_seconds
    FROM market_raw)
