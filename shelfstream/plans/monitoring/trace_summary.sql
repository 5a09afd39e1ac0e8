SELECT trace_id, count(*) AS message_count, count(DISTINCT event_id) AS event_id_count,
    count(DISTINCT brand_id) AS brand_count, count(DISTINCT correlation_id) AS correlation_count,
    min(publish_time) AS started_at, max(publish_time) AS ended_at,
    first(event_type ORDER BY publish_time, message_id) AS first_event_type,
    max(retry_count) AS max_retry_count, coalesce(bool_or(is_replay), false) AS has_replay
FROM topic_events
WHERE trace_id IS NOT NULL
GROUP BY 1
