-- Each distinct category with its identifier-safe slug and profile count.
SELECT category,
       coalesce(regexp_replace(regexp_replace(regexp_replace(lower(category), '[ \-]+', '_', 'g'),
                '[^a-z0-9_]', '', 'g'), '^([0-9])', '_\1'), '') AS slug,
       count(*) AS profiles
FROM coin_profiles GROUP BY category
