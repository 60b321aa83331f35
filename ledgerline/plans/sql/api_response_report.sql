-- Saved responses: all, successful, successful but not one JSON array, and empty arrays.
SELECT count(*) AS responses,
       count(*) FILTER (WHERE http_status = 200) AS successful,
       count(*) FILTER (WHERE http_status = 200 AND NOT (json_valid(body) AND json_type(body) = 'ARRAY')) AS rejected,
       count(*) FILTER (WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                        AND json_array_length(body) = 0) AS empty
FROM api_responses
