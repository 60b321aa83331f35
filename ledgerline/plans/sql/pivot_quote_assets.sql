-- Listing counts per coin and quote asset, compared exactly; 0 when none.
SELECT coin_id,
       CAST(sum(CASE WHEN quote_asset = 'USD' THEN 1 ELSE 0 END) AS BIGINT) AS usd,
       CAST(sum(CASE WHEN quote_asset = 'USDT' THEN 1 ELSE 0 END) AS BIGINT) AS usdt,
       CAST(sum(CASE WHEN quote_asset = 'USDC' THEN 1 ELSE 0 END) AS BIGINT) AS usdc,
       CAST(sum(CASE WHEN quote_asset = 'EUR' THEN 1 ELSE 0 END) AS BIGINT) AS eur
FROM venue_listings GROUP BY coin_id
