-- needs: staged_snapshots
-- Every coin id of the feed, the profiles, the listings and the archive, numbered in order.
WITH held AS (
    SELECT coin_id, 'feed' AS source, ingestion_date AS day FROM staged_snapshots
    UNION ALL SELECT coin_id, 'profiles', NULL FROM coin_profiles
    UNION ALL SELECT coin_id, 'listings', NULL FROM venue_listings
    UNION ALL SELECT coin_id, 'archive', quote_date FROM daily_quote_archive
), coins AS (
    SELECT coin_id, list_sort(list(DISTINCT source)) AS sources, min(day) AS first_quoted, max(day) AS last_quoted
    FROM held WHERE coin_id IS NOT NULL GROUP BY coin_id
), named AS (
    SELECT coin_id, symbol, coin_name FROM (
        SELECT coin_id, symbol, coin_name, 0 AS choice, CAST(updated_at AS TIMESTAMP) AS known_at FROM coin_profiles
        UNION ALL SELECT coin_id, symbol, coin_name, 1, CAST(ingestion_date AS TIMESTAMP) FROM staged_snapshots
    )
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY choice, known_at DESC NULLS LAST, symbol DESC NULLS LAST,
                                                             coin_name DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY coins.coin_id) AS coin_number, coins.coin_id, symbol, coin_name,
       sources, first_quoted, last_quoted
FROM coins LEFT JOIN named ON coins.coin_id = named.coin_id
