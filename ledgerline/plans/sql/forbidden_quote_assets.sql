-- Forbidden quote assets that occur at least once.
SELECT DISTINCT quote_asset AS value_field FROM venue_listings
WHERE quote_asset IN ('BTC-like', 'ETH-like')
