WITH RECURSIVE opened(message_id, places, value) AS (
    SELECT message_id, []::INTEGER[], payload::JSON FROM messages
    WHERE try(json_type(payload)) IN ('ARRAY', 'VARCHAR')
    UNION ALL
    SELECT message_id, list_append(places, generate_subscripts(inside, 1)::INTEGER), unnest(inside)
    FROM (
        SELECT *, CASE json_type(value)
            WHEN 'ARRAY' THEN json_extract(value, '$[*]')
            WHEN 'VARCHAR' THEN [try(json(value ->> '$'))]
        END AS inside
        FROM opened
    )
)
SELECT message_id, row_number() OVER (PARTITION BY message_id ORDER BY places)::INTEGER AS item_number,
    len(places)::INTEGER AS layers,
    if(json_type(value, '/eventMetadata/eventId') = 'VARCHAR', value ->> '/eventMetadata/eventId', NULL) AS event_id,
    if(json_type(value, '/brand/brandId') = 'VARCHAR', value ->> '/brand/brandId', NULL) AS brand_id
FROM opened WHERE json_type(value) = 'OBJECT'
