-- needs: staged_snapshots
-- Raw and staged rows of each week, counted from the first day with raw rows.
WITH bounds AS (
    SELECT coalesce(CAST(min(ingestion_timestamp) AS DATE), DATE '2026-01-01') AS first_day,
           coalesce(CAST(max(ingestion_timestamp) AS DATE), DATE '2026-01-01') AS last_day
    FROM market_raw
), weeks AS (
    SELECT week, first_day + CAST(7 * (week - 1) AS INTEGER) AS week_start
    FROM bounds, unnest(generate_series(1, (last_day - first_day) // 7 + 1)) AS w (week)
)
SELECT week AS week_number, week_start, week_start + 7 AS week_end,
       (SELECT count(*) FROM market_raw WHERE CAST(ingestion_timestamp AS DATE) >= week_start
                                          AND CAST(ingestion_timestamp AS DATE) < week_start + 7) AS raw_rows,
       (SELECT count(*) FROM staged_snapshots WHERE ingestion_date >= week_start AND ingestion_date < week_start + 7) AS staged_rows
FROM weeks
