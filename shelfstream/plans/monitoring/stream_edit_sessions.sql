WITH gaps AS (
    SELECT *,
        epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY initiated_by ORDER BY event_time)) AS gap
    FROM topic_events WHERE initiated_by IS NOT NULL
)
SELECT initiated_by, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(DISTINCT brand_id) AS brand_count
FROM (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY initiated_by ORDER BY event_time) AS session
        FROM gaps
)
GROUP BY initiated_by, session
