WITH states AS (
    SELECT message_id, brand_id, event_time, object_id,
        lag(object_id) OVER (PARTITION BY brand_id ORDER BY event_time, publish_time, message_id) AS previous_id
    FROM topic_events SEMI JOIN (FROM layout_nodes WHERE place = '/brand/supportedMarkets' AND fits) USING (object_id)
    WHERE brand_id IS NOT NULL
),
now AS (SELECT message_id, country FROM states JOIN countries USING (object_id)),
before AS (SELECT message_id, country FROM states JOIN countries ON countries.object_id = previous_id)
SELECT message_id, country, brand_id, movement, event_time
FROM states JOIN (
    SELECT *, 'entered' AS movement FROM (FROM now EXCEPT FROM before)
    UNION ALL SELECT *, 'left' FROM (FROM before EXCEPT FROM now)
) USING (message_id)
