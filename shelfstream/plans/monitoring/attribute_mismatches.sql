SELECT message_id,
    CASE
        WHEN attribute_type IS NULL THEN 'no_attribute' WHEN event_type IS NULL THEN 'no_payload_type' ELSE 'different'
    END AS problem,
    attribute_type, event_type AS payload_type, source
FROM topic_events
WHERE attribute_type IS DISTINCT FROM event_type
