-- Each venue's closest other venue, ties to the smaller id; great-circle distance
-- in km (radius 3961 mi, 1.60934 km per mi).
WITH v AS (
    SELECT venue_id, latitude * pi() / 180 AS la, longitude * pi() / 180 AS lo
    FROM exchange_venues WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), p AS (
    SELECT a.venue_id, b.venue_id AS other,
           pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2) AS h
    FROM v a JOIN v b ON a.venue_id <> b.venue_id
), d AS (
    SELECT venue_id, other,
           CAST(7922 AS DOUBLE) * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) * CAST(1.60934 AS DOUBLE) AS distance_km
    FROM p
)
SELECT venue_id, other AS nearest_venue_id, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY distance_km, other) AS rn FROM d)
WHERE rn = 1
