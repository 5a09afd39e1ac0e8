SELECT message_id, event_id, publish_time, text AS payload
FROM topic_events
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY publish_time, message_id) = 1
