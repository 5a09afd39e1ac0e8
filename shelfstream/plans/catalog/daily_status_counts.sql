WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS status_day
    FROM (SELECT (publish_time AT TIME ZONE 'UTC')::DATE AS day FROM inbound_messages)
)
SELECT status_day, status, count(*) AS brand_count
FROM (
    SELECT * FROM days JOIN topic_events ON (event_time AT TIME ZONE 'UTC')::DATE <= status_day
    WHERE brand_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY status_day, brand_id ORDER BY event_time DESC, publish_time DESC, message_id DESC
    ) = 1
)
GROUP BY 1, 2
