-- Venues whose listings of a coin open or close, per day on which any does.
WITH days AS (
    SELECT coin_id, listed_from AS day FROM venue_listings WHERE listed_from IS NOT NULL
    UNION SELECT coin_id, listed_until FROM venue_listings WHERE listed_until IS NOT NULL
)
SELECT coin_id, day,
       list_sort(coalesce((SELECT list(DISTINCT venue_id) FROM venue_listings l WHERE venue_id IS NOT NULL
                           AND l.coin_id IS NOT DISTINCT FROM days.coin_id AND listed_from = day), [])) AS opened_venues,
       list_sort(coalesce((SELECT list(DISTINCT venue_id) FROM venue_listings l WHERE venue_id IS NOT NULL
                           AND l.coin_id IS NOT DISTINCT FROM days.coin_id AND listed_until = day), [])) AS closed_venues
FROM days
