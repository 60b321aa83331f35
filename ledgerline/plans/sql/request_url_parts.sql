-- Host, path and paging parameters of each request URL by plain text rules.
WITH u AS (
    SELECT response_id, request_url AS u,
           replace(replace(request_url, 'http://', ''), 'https://', '') AS p
    FROM api_responses
)
SELECT response_id,
       split_part(split_part(replace(replace(replace(u, 'android-app://', ''), 'http://', ''), 'https://', ''),
                  '/', 1), '?', 1) AS url_host,
       split_part(CASE WHEN strpos(p, '/') > 0 THEN substr(p, strpos(p, '/') + 1)
                       WHEN strpos(p, '?') > 0 THEN substr(p, strpos(p, '?'))
                       ELSE p END, '?', 1) AS url_path,
       nullif(split_part(split_part(u, 'page=', 2), '&', 1), '') AS page,
       nullif(split_part(split_part(u, 'per_page=', 2), '&', 1), '') AS per_page
FROM u
