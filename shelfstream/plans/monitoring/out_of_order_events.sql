SELECT message_id, brand_id, event_time,
    max(event_time) OVER (
        PARTITION BY brand_id ORDER BY publish_time, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen,
    (epoch_us(newest_seen) - epoch_us(event_time)) // 1000 AS behind_ms, is_replay
FROM topic_events
WHERE brand_id IS NOT NULL
QUALIFY event_time < newest_seen
