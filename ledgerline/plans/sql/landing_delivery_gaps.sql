-- Neighbouring landing files, by name, that were delivered more than a day apart.
WITH files AS (
    SELECT DISTINCT file_name, TRY_CAST(replace(file_name[16:25], '/', '-') AS DATE) AS day
    FROM landing_lines WHERE regexp_matches(file_name, '^stage/quotehub/[0-9]{4}/[0-9]{2}/[0-9]{2}/')
), placed AS (
    SELECT file_name, day, lag(file_name) OVER by_name AS previous_file, lag(day) OVER by_name AS previous_day
    FROM files WHERE day IS NOT NULL WINDOW by_name AS (ORDER BY file_name)
)
SELECT previous_file, file_name AS next_file, previous_day + 1 AS first_missing, day - 1 AS last_missing,
       day - previous_day - 1 AS missing_days
FROM placed WHERE day - previous_day > 1
