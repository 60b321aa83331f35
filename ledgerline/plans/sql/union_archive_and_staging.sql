-- needs: staged_snapshots
-- The archive and the staged snapshots stacked by column name, tagged by source.
SELECT 'daily_quote_archive' AS _source_relation, coin_id, quote_date, close_price, market_cap,
       volume_24h, rank, exported_at, CAST(NULL AS BIGINT) AS market_cap_rank,
       CAST(NULL AS DOUBLE) AS current_price_usd
FROM daily_quote_archive
UNION ALL
SELECT 'stg_market_snapshots', coin_id, ingestion_date, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       total_volume_usd, CAST(NULL AS INTEGER), CAST(NULL AS TIMESTAMP), market_cap_rank, current_price_usd
FROM staged_snapshots
