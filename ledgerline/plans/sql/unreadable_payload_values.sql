-- Payload values that cannot be read as their staging type, one row per raw row and field.
WITH p AS (
    SELECT ingestion_timestamp, j,
           CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS coin_id
    FROM (SELECT ingestion_timestamp, CAST(raw_payload AS JSON) AS j FROM market_raw
          WHERE json_valid(raw_payload)
            AND len(json_keys(raw_payload)) = len(list_distinct(json_keys(raw_payload))))
    WHERE json_exists(j, '$.id')
)
SELECT ingestion_timestamp, coin_id, 'current_price' AS field, CAST(json_extract(j, '$.current_price') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.current_price'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.current_price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'high_24h' AS field, CAST(json_extract(j, '$.high_24h') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.high_24h'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.high_24h'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'low_24h' AS field, CAST(json_extract(j, '$.low_24h') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.low_24h'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.low_24h'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'price_change_24h' AS field, CAST(json_extract(j, '$.price_change_24h') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.price_change_24h'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.price_change_24h'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'price_change_percentage_24h' AS field, CAST(json_extract(j, '$.price_change_percentage_24h') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.price_change_percentage_24h'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.price_change_percentage_24h'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'market_cap' AS field, CAST(json_extract(j, '$.market_cap') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.market_cap'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.market_cap'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'total_volume' AS field, CAST(json_extract(j, '$.total_volume') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.total_volume'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.total_volume'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'circulating_supply' AS field, CAST(json_extract(j, '$.circulating_supply') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.circulating_supply'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.circulating_supply'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'total_supply' AS field, CAST(json_extract(j, '$.total_supply') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.total_supply'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.total_supply'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'max_supply' AS field, CAST(json_extract(j, '$.max_supply') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.max_supply'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.max_supply'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'ath' AS field, CAST(json_extract(j, '$.ath') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.ath'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.ath'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'ath_change_percentage' AS field, CAST(json_extract(j, '$.ath_change_percentage') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.ath_change_percentage'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.ath_change_percentage'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'atl' AS field, CAST(json_extract(j, '$.atl') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.atl'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.atl'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'atl_change_percentage' AS field, CAST(json_extract(j, '$.atl_change_percentage') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.atl_change_percentage'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.atl_change_percentage'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'market_cap_rank' AS field, CAST(json_extract(j, '$.market_cap_rank') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.market_cap_rank'), 'NULL') <> 'NULL' AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.market_cap_rank'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'ath_date' AS field, CAST(json_extract(j, '$.ath_date') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.ath_date'), 'NULL') <> 'NULL' AND NOT coalesce(json_type(j, '$.ath_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ath_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') AND TRY_CAST(regexp_replace(json_extract_string(j, '$.ath_date'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'atl_date' AS field, CAST(json_extract(j, '$.atl_date') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.atl_date'), 'NULL') <> 'NULL' AND NOT coalesce(json_type(j, '$.atl_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.atl_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') AND TRY_CAST(regexp_replace(json_extract_string(j, '$.atl_date'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT ingestion_timestamp, coin_id, 'last_updated' AS field, CAST(json_extract(j, '$.last_updated') AS VARCHAR) AS raw_value FROM p
WHERE coalesce(json_type(j, '$.last_updated'), 'NULL') <> 'NULL' AND NOT coalesce(json_type(j, '$.last_updated') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.last_updated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') AND TRY_CAST(regexp_replace(json_extract_string(j, '$.last_updated'), '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL, false)
