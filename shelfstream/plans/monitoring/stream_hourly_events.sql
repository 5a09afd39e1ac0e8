SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, source_system, count(*) AS event_count,
    count(*) FILTER (epoch_us(publish_time) - epoch_us(event_time) > 600000000) AS late_count,
    count(*) FILTER (retry_count > 0) AS retried_count, count(*) FILTER (is_replay) AS replay_count
FROM topic_events
GROUP BY 1, 2
