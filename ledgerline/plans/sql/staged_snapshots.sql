-- Staging rows: one typed snapshot per (coin_id, ingestion_date), the latest load
-- first, then the latest update (NULL lowest); remaining ties by the other columns.
WITH parsed AS (
    SELECT ingestion_timestamp, CAST(raw_payload AS JSON) AS j
    FROM market_raw
    WHERE json_valid(raw_payload)
      AND len(json_keys(raw_payload)) = len(list_distinct(json_keys(raw_payload)))
),
fields AS (
    SELECT ingestion_timestamp,
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.symbol') AS symbol,
           json_extract_string(j, '$.name') AS name,
           json_extract_string(j, '$.current_price') AS current_price,
           json_extract_string(j, '$.high_24h') AS high_24h,
           json_extract_string(j, '$.low_24h') AS low_24h,
           json_extract_string(j, '$.price_change_24h') AS price_change_24h,
           json_extract_string(j, '$.price_change_percentage_24h') AS price_change_percentage_24h,
           json_extract_string(j, '$.market_cap') AS market_cap,
           json_extract_string(j, '$.market_cap_rank') AS market_cap_rank,
           json_extract_string(j, '$.total_volume') AS total_volume,
           json_extract_string(j, '$.circulating_supply') AS circulating_supply,
           json_extract_string(j, '$.total_supply') AS total_supply,
           json_extract_string(j, '$.max_supply') AS max_supply,
           json_extract_string(j, '$.ath') AS ath,
           json_extract_string(j, '$.ath_change_percentage') AS ath_change_percentage,
           json_extract_string(j, '$.ath_date') AS ath_date,
           json_extract_string(j, '$.atl') AS atl,
           json_extract_string(j, '$.atl_change_percentage') AS atl_change_percentage,
           json_extract_string(j, '$.atl_date') AS atl_date,
           json_extract_string(j, '$.last_updated') AS last_updated
    FROM parsed
    WHERE json_exists(j, '$.id')
),
typed AS (
    SELECT id AS coin_id, symbol, name AS coin_name,
           CASE WHEN regexp_full_match(current_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(current_price AS DOUBLE) END AS current_price_usd,
           CASE WHEN regexp_full_match(high_24h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(high_24h AS DOUBLE) END AS high_24h_usd,
           CASE WHEN regexp_full_match(low_24h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(low_24h AS DOUBLE) END AS low_24h_usd,
           CASE WHEN regexp_full_match(price_change_24h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(price_change_24h AS DOUBLE) END AS price_change_24h_usd,
           CASE WHEN regexp_full_match(price_change_percentage_24h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(price_change_percentage_24h AS DOUBLE) END AS price_change_pct_24h,
           CASE WHEN regexp_full_match(market_cap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(market_cap AS DOUBLE) END AS market_cap_usd,
           CASE WHEN regexp_full_match(market_cap_rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(market_cap_rank AS DOUBLE)) AS BIGINT) END AS market_cap_rank,
           CASE WHEN regexp_full_match(total_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(total_volume AS DOUBLE) END AS total_volume_usd,
           CASE WHEN regexp_full_match(circulating_supply, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(circulating_supply AS DOUBLE) END AS circulating_supply,
           CASE WHEN regexp_full_match(total_supply, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(total_supply AS DOUBLE) END AS total_supply,
           CASE WHEN regexp_full_match(max_supply, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(max_supply AS DOUBLE) END AS max_supply,
           CASE WHEN regexp_full_match(ath, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ath AS DOUBLE) END AS ath_usd,
           CASE WHEN regexp_full_match(ath_change_percentage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ath_change_percentage AS DOUBLE) END AS ath_change_pct,
           CASE WHEN regexp_full_match(ath_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(ath_date, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS ath_date,
           CASE WHEN regexp_full_match(atl, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(atl AS DOUBLE) END AS atl_usd,
           CASE WHEN regexp_full_match(atl_change_percentage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(atl_change_percentage AS DOUBLE) END AS atl_change_pct,
           CASE WHEN regexp_full_match(atl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(atl_date, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS atl_date,
           CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(regexp_replace(last_updated, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS coin_last_updated_at,
           ingestion_timestamp,
           CAST(ingestion_timestamp AS DATE) AS ingestion_date
    FROM fields
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY coin_id, ingestion_date
        ORDER BY ingestion_timestamp DESC NULLS LAST, coin_last_updated_at DESC NULLS LAST,
                 symbol DESC NULLS LAST, coin_name DESC NULLS LAST, current_price_usd DESC NULLS LAST,
                 high_24h_usd DESC NULLS LAST, low_24h_usd DESC NULLS LAST,
                 price_change_24h_usd DESC NULLS LAST, price_change_pct_24h DESC NULLS LAST,
                 market_cap_usd DESC NULLS LAST, market_cap_rank DESC NULLS LAST,
                 total_volume_usd DESC NULLS LAST, circulating_supply DESC NULLS LAST,
                 total_supply DESC NULLS LAST, max_supply DESC NULLS LAST, ath_usd DESC NULLS LAST,
                 ath_change_pct DESC NULLS LAST, ath_date DESC NULLS LAST, atl_usd DESC NULLS LAST,
                 atl_change_pct DESC NULLS LAST, atl_date DESC NULLS LAST) AS rn
    FROM typed
)
SELECT md5(coalesce(coin_id, '_surrogate_key_null_') || '-'
           || coalesce(strftime(ingestion_date, '%Y-%m-%d'), '_surrogate_key_null_')) AS surrogate_key,
       coin_id, symbol, coin_name, current_price_usd, high_24h_usd, low_24h_usd,
       price_change_24h_usd, price_change_pct_24h, market_cap_usd, market_cap_rank,
       total_volume_usd, circulating_supply, total_supply, max_supply, ath_usd, ath_change_pct,
       ath_date, atl_usd, atl_change_pct, atl_date, coin_last_updated_at, ingestion_timestamp,
       ingestion_date
FROM ranked
WHERE rn = 1
