SELECT session_id, count(message_id) AS message_count, coalesce(sum(byte_count), 0)::BIGINT AS byte_count,
    first(message_id ORDER BY publish_time, message_id) AS first_message_id,
    last(message_id ORDER BY publish_time, message_id) AS last_message_id
FROM feed_sessions LEFT JOIN (FROM messages WHERE is_deliverable)
    ON publish_time >= connected_at AND publish_time < coalesce(disconnected_at, 'infinity')
GROUP BY 1
