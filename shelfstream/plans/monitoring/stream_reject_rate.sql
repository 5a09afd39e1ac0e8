SELECT time_bucket(INTERVAL 15 MINUTE, publish_time) - to_minutes(earlier) AS window_start, count(*) AS row_count,
    count(*) FILTER (NOT is_object) AS rejected, rejected / row_count AS reject_rate,
    rejected >= 3 AND rejected * 10 > row_count AS is_alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM message_rows)
GROUP BY 1
