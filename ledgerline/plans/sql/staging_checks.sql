-- needs: staged_snapshots
-- Failure counts of the nine staging checks.
SELECT check_name, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'not_null_coin_id' AS check_name, 'coin_id' AS column_name, CAST(count(*) FILTER (WHERE coin_id IS NULL) AS BIGINT) AS failures FROM staged_snapshots
    UNION ALL SELECT 'not_null_symbol', 'symbol', CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) FROM staged_snapshots
    UNION ALL SELECT 'not_null_coin_name', 'coin_name', CAST(count(*) FILTER (WHERE coin_name IS NULL) AS BIGINT) FROM staged_snapshots
    UNION ALL SELECT 'not_null_current_price_usd', 'current_price_usd', CAST(count(*) FILTER (WHERE current_price_usd IS NULL) AS BIGINT) FROM staged_snapshots
    UNION ALL SELECT 'not_null_market_cap_rank', 'market_cap_rank', CAST(count(*) FILTER (WHERE market_cap_rank IS NULL) AS BIGINT) FROM staged_snapshots
    UNION ALL SELECT 'not_null_ingestion_date', 'ingestion_date', CAST(count(*) FILTER (WHERE ingestion_date IS NULL) AS BIGINT) FROM staged_snapshots
    UNION ALL SELECT 'accepted_range_current_price_usd', 'current_price_usd', CAST(count(*) FILTER (WHERE current_price_usd < 0) AS BIGINT) FROM staged_snapshots
    UNION ALL SELECT 'accepted_range_market_cap_usd', 'market_cap_usd', CAST(count(*) FILTER (WHERE market_cap_usd < 0) AS BIGINT) FROM staged_snapshots
    UNION ALL SELECT 'accepted_range_market_cap_rank', 'market_cap_rank', CAST(count(*) FILTER (WHERE market_cap_rank < 1 OR market_cap_rank > 100) AS BIGINT) FROM staged_snapshots
)
