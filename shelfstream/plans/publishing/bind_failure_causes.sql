SELECT (received_at AT TIME ZONE 'UTC')::DATE AS request_day,
    CASE
        WHEN text IS NOT NULL THEN split_part(place, '/*', 1)
        WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'no content'
        WHEN json_valid(payload) THEN 'no object'
        ELSE 'broken JSON'
    END AS cause,
    count(DISTINCT request_id) AS request_count, min(request_id) AS example_request_id
FROM request_objects LEFT JOIN objects USING (text) LEFT JOIN converted_nodes USING (object_id)
WHERE text IS NULL OR NOT converts
GROUP BY 1, 2
