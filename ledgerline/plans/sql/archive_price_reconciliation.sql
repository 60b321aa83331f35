-- Each archived close with the newest readable raw quote as of its export.
WITH parsed AS (
    SELECT ingestion_timestamp AS loaded, CAST(raw_payload AS JSON) AS j FROM market_raw
    WHERE json_valid(raw_payload) AND len(json_keys(raw_payload)) = len(list_distinct(json_keys(raw_payload)))
), texts AS (
    SELECT loaded, json_extract_string(j, '$.id') AS coin_id, json_extract_string(j, '$.current_price') AS price_text,
           json_extract_string(j, '$.last_updated') AS updated_text
    FROM parsed
), quotes AS (
    SELECT loaded, coin_id, TRY_CAST(price_text AS DOUBLE) AS price
    FROM texts
    WHERE coin_id IS NOT NULL AND loaded IS NOT NULL
      AND regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, loaded
        ORDER BY TRY_CAST(regexp_replace(updated_text, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) DESC NULLS LAST,
                 price DESC) = 1
), closes AS (
    SELECT coin_id, quote_date, exported_at,
           CASE WHEN regexp_full_match(close_price, '[+-]?[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(close_price AS DOUBLE) END AS close_usd
    FROM daily_quote_archive
    QUALIFY row_number() OVER (PARTITION BY coin_id, quote_date
                               ORDER BY exported_at DESC NULLS LAST, close_price DESC NULLS LAST) = 1
)
SELECT closes.coin_id, quote_date, close_usd, loaded AS quoted_at, price AS quote_usd,
       CASE WHEN close_usd <> 0 THEN price / close_usd - 1 END AS deviation
FROM closes ASOF LEFT JOIN quotes ON closes.coin_id = quotes.coin_id AND closes.exported_at >= quotes.loaded
