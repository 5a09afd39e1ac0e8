SELECT event_id, count(*) AS message_count, count(*) FILTER (is_replay) AS replay_count,
    count(DISTINCT coalesce(content -> '/brand', 'null')) AS variant_count, variant_count > 1 AS is_conflict,
    first(message_id ORDER BY publish_time, message_id) AS first_message_id
FROM topic_events JOIN identities USING (text)
WHERE event_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
