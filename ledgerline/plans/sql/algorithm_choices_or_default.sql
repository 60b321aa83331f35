-- Hashing algorithms by use, with the default list for requests that match no profile.
WITH matching AS (
    SELECT 'active' AS request, hashing_algorithm AS algorithm FROM coin_profiles WHERE is_active
    UNION ALL SELECT 'future', hashing_algorithm FROM coin_profiles WHERE genesis_date > DATE '2100-01-01'
), ranked AS (
    SELECT request, algorithm, row_number() OVER (PARTITION BY request ORDER BY count(*) DESC, algorithm NULLS FIRST) AS position
    FROM matching GROUP BY request, algorithm
), defaults AS (
    SELECT * FROM (VALUES ('active'), ('future'), ('missing')) AS r (request), (VALUES (1, 'SHA-256'), (2, 'Scrypt')) AS d (position, algorithm)
)
SELECT request, CAST(position AS INTEGER) AS position, algorithm FROM ranked
UNION ALL
SELECT request, position, algorithm FROM defaults WHERE request NOT IN (SELECT request FROM ranked)
