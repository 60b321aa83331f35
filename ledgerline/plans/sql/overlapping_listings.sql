-- Listing periods that are empty or overlap the next period of the same coin and venue.
WITH p AS (
    SELECT listing_id, coin_id, venue_id, listed_from AS lower_bound,
           coalesce(listed_until, DATE '2099-12-31') AS upper_bound,
           lead(listed_from) OVER w AS next_lower_bound,
           lead(1) OVER w IS NULL AS is_last
    FROM venue_listings
    WINDOW w AS (PARTITION BY coin_id, venue_id
                 ORDER BY listed_from, coalesce(listed_until, DATE '2099-12-31'), listing_id)
), g AS (
    SELECT *, coalesce(lower_bound < upper_bound, false) AS lower_ok,
           CASE WHEN upper_bound IS NULL THEN false WHEN is_last THEN true
                ELSE coalesce(upper_bound <= next_lower_bound, false) END AS next_ok
    FROM p
)
SELECT listing_id, coin_id, venue_id, lower_bound, upper_bound, next_lower_bound, lower_ok, next_ok
FROM g WHERE NOT lower_ok OR NOT next_ok
