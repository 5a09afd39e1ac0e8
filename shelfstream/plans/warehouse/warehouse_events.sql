SELECT message_id, (event_time AT TIME ZONE 'UTC')::DATE AS event_day,
    * EXCLUDE (message_id, attribute_type, source, object_id, text, event_time)
FROM topic_events
