-- MD5 key per listing over coin, venue and period, NULL rendered as empty text.
SELECT listing_id,
       md5(coalesce(coin_id, '') || '-' || coalesce(CAST(venue_id AS VARCHAR), '') || '-'
           || coalesce(strftime(listed_from, '%Y-%m-%d'), '') || '-'
           || coalesce(strftime(listed_until, '%Y-%m-%d'), '')) AS listing_key
FROM venue_listings
