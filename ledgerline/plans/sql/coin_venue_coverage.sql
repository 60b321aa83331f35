-- needs: staged_snapshots
-- Per staged coin-day: open listings and distinct venues among them.
SELECT s.coin_id, s.ingestion_date, count(l.listing_id) AS open_listings,
       count(DISTINCT l.venue_id) AS open_venues
FROM staged_snapshots s
LEFT JOIN venue_listings l
  ON s.coin_id = l.coin_id AND l.listed_from <= s.ingestion_date
 AND (l.listed_until IS NULL OR s.ingestion_date < l.listed_until)
WHERE s.coin_id IS NOT NULL
GROUP BY s.coin_id, s.ingestion_date
