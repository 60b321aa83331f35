-- needs: staged_snapshots
-- Each coin's days from its first to its last known price, with the newest known price as of each.
WITH known AS (
    SELECT coin_id, day, coalesce(max(staged), max(closed)) AS price,
           CASE WHEN max(staged) IS NULL THEN 'archive' ELSE 'staged' END AS origin
    FROM (
        SELECT coin_id, ingestion_date AS day, current_price_usd AS staged, NULL::DOUBLE AS closed FROM staged_snapshots
        UNION ALL
        SELECT coin_id, quote_date, NULL, CASE WHEN regexp_full_match(close_price, '[+-]?[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?')
                                               THEN TRY_CAST(close_price AS DOUBLE) END
        FROM daily_quote_archive
    )
    WHERE coin_id IS NOT NULL AND day IS NOT NULL
    GROUP BY coin_id, day HAVING price IS NOT NULL
), days AS (
    SELECT coin_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS quote_date
    FROM known GROUP BY coin_id
)
SELECT days.coin_id, quote_date, price AS price_usd, CASE WHEN day = quote_date THEN origin ELSE 'carried' END AS price_source
FROM days ASOF JOIN known ON days.coin_id = known.coin_id AND days.quote_date >= known.day
