-- needs: daily_market_summary
-- NULL-safe ratio, difference and sum from the daily summary.
SELECT report_date, coin_id,
       total_volume_usd / NULLIF(market_cap_usd, 0) AS volume_to_cap,
       coalesce(max_supply, 0) - coalesce(circulating_supply, 0) AS unissued_supply,
       coalesce(high_24h_usd, 0) + coalesce(low_24h_usd, 0) + coalesce(current_price_usd, 0) AS price_band_total
FROM daily_market_summary
