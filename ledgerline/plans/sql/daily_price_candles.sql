-- First, highest, lowest and last price per coin and day over all readable raw quotes.
WITH parsed AS (
    SELECT ingestion_timestamp AS loaded, CAST(raw_payload AS JSON) AS j FROM market_raw
    WHERE json_valid(raw_payload) AND len(json_keys(raw_payload)) = len(list_distinct(json_keys(raw_payload)))
), texts AS (
    SELECT loaded, json_extract_string(j, '$.id') AS coin_id, json_extract_string(j, '$.current_price') AS price_text,
           json_extract_string(j, '$.last_updated') AS updated_text
    FROM parsed
), quotes AS (
    SELECT loaded, coin_id, TRY_CAST(price_text AS DOUBLE) AS price,
           TRY_CAST(regexp_replace(updated_text, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS updated
    FROM texts
    WHERE coin_id IS NOT NULL AND regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), placed AS (
    SELECT *, CAST(loaded AS DATE) AS day,
           row_number() OVER (PARTITION BY coin_id, CAST(loaded AS DATE)
                              ORDER BY loaded, updated DESC NULLS LAST, price DESC) AS from_start,
           row_number() OVER (PARTITION BY coin_id, CAST(loaded AS DATE)
                              ORDER BY loaded DESC, updated DESC NULLS LAST, price DESC) AS from_end
    FROM quotes WHERE price IS NOT NULL
)
SELECT coin_id, day AS ingestion_date, max(price) FILTER (from_start = 1) AS open_usd, max(price) AS high_usd,
       min(price) AS low_usd, max(price) FILTER (from_end = 1) AS close_usd, count(DISTINCT loaded) AS quotes
FROM placed GROUP BY coin_id, day
