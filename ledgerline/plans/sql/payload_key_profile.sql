-- Top-level payload keys: rows with the key, rows where it is null, first and last load seen.
WITH p AS (
    SELECT ingestion_timestamp, CAST(raw_payload AS JSON) AS j FROM market_raw
    WHERE json_valid(raw_payload) AND json_type(CAST(raw_payload AS JSON)) = 'OBJECT'
      AND len(json_keys(raw_payload)) = len(list_distinct(json_keys(raw_payload)))
), k AS (
    SELECT ingestion_timestamp, j, unnest(json_keys(j)) AS payload_key FROM p
)
SELECT payload_key, count(*) AS rows,
       count(*) FILTER (WHERE json_type(j, '$."' || payload_key || '"') = 'NULL') AS null_rows,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM k GROUP BY payload_key
