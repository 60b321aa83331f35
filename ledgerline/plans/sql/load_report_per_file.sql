-- Per staged file: lines, loaded (one JSON object, no repeated top-level key, after
-- dropping one leading byte-order mark and surrounding white space), rejected, blank.
WITH c AS (
    SELECT file_name, line,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS t
    FROM landing_lines
), s AS (
    SELECT file_name,
           CASE WHEN starts_with(t, '{') AND json_valid(t)
                     AND len(json_keys(t)) = len(list_distinct(json_keys(t))) THEN 'loaded'
                WHEN regexp_full_match(line, '\s*') THEN 'blank'
                ELSE 'rejected' END AS st
    FROM c
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE st = 'loaded') AS loaded,
       count(*) FILTER (WHERE st = 'rejected') AS rejected, count(*) FILTER (WHERE st = 'blank') AS blank
FROM s GROUP BY file_name
