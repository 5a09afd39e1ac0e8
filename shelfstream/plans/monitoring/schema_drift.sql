SELECT event_version, place AS json_path, if(kind IS NULL, 'unknown', 'mistyped') AS problem,
    count(DISTINCT message_id) AS event_count, min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM topic_events JOIN layout_nodes USING (object_id)
WHERE kind IS NULL OR (NOT fits AND json_type <> 'null')
GROUP BY 1, 2, 3
