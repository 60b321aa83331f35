-- needs: staged_snapshots
-- Daily summary: staged rows with a price range and the circulating share of the
-- maximum supply (rounded half away from zero on the shortest decimal text).
SELECT ingestion_date AS report_date, coin_id, symbol, coin_name, current_price_usd,
       high_24h_usd, low_24h_usd, high_24h_usd - low_24h_usd AS price_range_usd,
       price_change_24h_usd, price_change_pct_24h, market_cap_usd, market_cap_rank,
       total_volume_usd, circulating_supply, total_supply, max_supply,
       CASE WHEN max_supply > 0 THEN CAST(round(CAST(CAST(circulating_supply / max_supply * 100 AS VARCHAR)
            AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS pct_supply_in_circulation
FROM staged_snapshots
