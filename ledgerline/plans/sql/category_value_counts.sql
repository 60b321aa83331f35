-- Distinct categories with counts and a position by count desc, then value asc, NULL first.
SELECT category, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category ASC NULLS FIRST) AS INTEGER) AS position
FROM coin_profiles GROUP BY category
