-- Listing status values outside the accepted set, compared exactly.
SELECT status, count(*) AS rows FROM venue_listings
WHERE status IS NOT NULL AND status NOT IN ('active', 'delisted', 'suspended')
GROUP BY status
