-- Listings with a status whose venue is not in the venue list.
SELECT listing_id, venue_id FROM venue_listings l
WHERE status IS NOT NULL AND venue_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM exchange_venues v WHERE v.venue_id = l.venue_id)
