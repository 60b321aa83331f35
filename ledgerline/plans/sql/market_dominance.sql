-- needs: staged_snapshots
-- Each coin's percentage of the market cap of all coins staged on its day.
SELECT ingestion_date AS report_date, coin_id, symbol, coin_name, market_cap_usd, market_cap_rank,
       sum(market_cap_usd) OVER same_day AS total_market_cap_usd,
       round(market_cap_usd / nullif(sum(market_cap_usd) OVER same_day, 0) * 100, 4) AS market_dominance_pct
FROM staged_snapshots
WINDOW same_day AS (PARTITION BY ingestion_date)
