-- needs: daily_market_summary, market_dominance, top_movers_daily
-- Failure counts of the ten mart checks.
SELECT model, check_name, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'daily_market_summary' AS model, 'not_null_report_date' AS check_name, 'report_date' AS column_name, CAST(count(*) FILTER (WHERE report_date IS NULL) AS BIGINT) AS failures FROM daily_market_summary
    UNION ALL SELECT 'daily_market_summary', 'not_null_coin_id', 'coin_id', CAST(count(*) FILTER (WHERE coin_id IS NULL) AS BIGINT) FROM daily_market_summary
    UNION ALL SELECT 'daily_market_summary', 'not_null_current_price_usd', 'current_price_usd', CAST(count(*) FILTER (WHERE current_price_usd IS NULL) AS BIGINT) FROM daily_market_summary
    UNION ALL SELECT 'daily_market_summary', 'accepted_range_price_range_usd', 'price_range_usd', CAST(count(*) FILTER (WHERE price_range_usd < 0) AS BIGINT) FROM daily_market_summary
    UNION ALL SELECT 'daily_market_summary', 'accepted_range_pct_supply_in_circulation', 'pct_supply_in_circulation', CAST(count(*) FILTER (WHERE pct_supply_in_circulation IS NOT NULL AND (pct_supply_in_circulation < 0 OR pct_supply_in_circulation > 100)) AS BIGINT) FROM daily_market_summary
    UNION ALL SELECT 'market_dominance', 'not_null_market_dominance_pct', 'market_dominance_pct', CAST(count(*) FILTER (WHERE market_dominance_pct IS NULL) AS BIGINT) FROM market_dominance
    UNION ALL SELECT 'market_dominance', 'accepted_range_market_dominance_pct', 'market_dominance_pct', CAST(count(*) FILTER (WHERE market_dominance_pct < 0 OR market_dominance_pct > 100) AS BIGINT) FROM market_dominance
    UNION ALL SELECT 'top_movers_daily', 'not_null_price_change_pct_24h', 'price_change_pct_24h', CAST(count(*) FILTER (WHERE price_change_pct_24h IS NULL) AS BIGINT) FROM top_movers_daily
    UNION ALL SELECT 'top_movers_daily', 'not_null_rank_by_gain', 'rank_by_gain', CAST(count(*) FILTER (WHERE rank_by_gain IS NULL) AS BIGINT) FROM top_movers_daily
    UNION ALL SELECT 'top_movers_daily', 'not_null_rank_by_loss', 'rank_by_loss', CAST(count(*) FILTER (WHERE rank_by_loss IS NULL) AS BIGINT) FROM top_movers_daily
)
