SELECT subscription_name, count(message_id) AS owed,
    count(message_id) FILTER (acked_at IS NULL) AS backlog,
    count(message_id) FILTER (attempts IS NULL) AS never_delivered,
    coalesce(sum(byte_count) FILTER (acked_at IS NULL), 0)::BIGINT AS backlog_bytes,
    min(publish_time) FILTER (acked_at IS NULL) AS oldest_publish_time
FROM subscriptions LEFT JOIN owed USING (subscription_name) LEFT JOIN attempts USING (subscription_name, message_id)
GROUP BY 1
