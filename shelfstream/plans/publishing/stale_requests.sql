SELECT request_id, r.brand_id, r.event_timestamp, count(message_id) AS known_events,
    max(event_time) AS known_time, coalesce(known_time > r.event_timestamp, false) AS is_stale
FROM bound_requests AS r LEFT JOIN topic_events AS e ON e.brand_id = r.brand_id AND publish_time <= received_at
WHERE r.brand_id IS NOT NULL AND r.event_timestamp IS NOT NULL
GROUP BY 1, 2, 3
