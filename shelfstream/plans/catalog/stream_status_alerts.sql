WITH heeded AS (
    SELECT message_id, brand_id, e.event_time, e.status, r.status AS first_status
    FROM topic_events AS e LEFT JOIN brand_registry AS r USING (brand_id)
    WHERE brand_id IS NOT NULL AND e.status IS NOT NULL
    QUALIFY e.event_time > greatest('-infinity', r.event_time, max(e.event_time) OVER (
        PARTITION BY brand_id ORDER BY publish_time, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))
)
SELECT message_id, brand_id, event_time,
    coalesce(lag(status) OVER (PARTITION BY brand_id ORDER BY event_time), first_status) AS old_status,
    status AS new_status
FROM heeded
QUALIFY old_status IS DISTINCT FROM new_status
