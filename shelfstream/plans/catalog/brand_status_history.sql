WITH runs AS (
    SELECT brand_id, status, min(place) AS start, min(event_time) AS valid_from, count(*) AS event_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY brand_id ORDER BY event_time, publish_time, message_id) AS place,
            row_number() OVER (PARTITION BY brand_id, status ORDER BY event_time, publish_time, message_id) AS own_place
        FROM topic_events WHERE brand_id IS NOT NULL
    )
    GROUP BY brand_id, status, place - own_place
)
SELECT brand_id, (row_number() OVER history)::INTEGER AS period_number, status, valid_from,
    lead(valid_from) OVER history AS valid_to, event_count
FROM runs
WINDOW history AS (PARTITION BY brand_id ORDER BY start)
