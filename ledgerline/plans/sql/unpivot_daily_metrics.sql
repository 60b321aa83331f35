-- needs: daily_market_summary
-- The daily summary in long form, one row per coin, day and metric, NULLs kept.
SELECT report_date, coin_id, 'current_price_usd' AS field_name, CAST(current_price_usd AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'high_24h_usd' AS field_name, CAST(high_24h_usd AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'low_24h_usd' AS field_name, CAST(low_24h_usd AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'price_range_usd' AS field_name, CAST(price_range_usd AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'price_change_24h_usd' AS field_name, CAST(price_change_24h_usd AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'price_change_pct_24h' AS field_name, CAST(price_change_pct_24h AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'market_cap_usd' AS field_name, CAST(market_cap_usd AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'market_cap_rank' AS field_name, CAST(market_cap_rank AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'total_volume_usd' AS field_name, CAST(total_volume_usd AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'circulating_supply' AS field_name, CAST(circulating_supply AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'total_supply' AS field_name, CAST(total_supply AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'max_supply' AS field_name, CAST(max_supply AS DOUBLE) AS value FROM daily_market_summary
UNION ALL SELECT report_date, coin_id, 'pct_supply_in_circulation' AS field_name, CAST(pct_supply_in_circulation AS DOUBLE) AS value FROM daily_market_summary
