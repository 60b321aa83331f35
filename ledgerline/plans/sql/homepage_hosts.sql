-- Profiles per homepage host by plain text rules.
SELECT split_part(split_part(replace(replace(replace(homepage_url, 'android-app://', ''), 'http://', ''),
                  'https://', ''), '/', 1), '?', 1) AS host,
       count(*) AS profiles
FROM coin_profiles GROUP BY 1
