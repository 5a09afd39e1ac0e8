WITH sent AS (
    SELECT event_id, count(*) AS sent FROM topic_events WHERE publish_time < '2025-03-24T00:00:00Z' GROUP BY 1
),
stored AS (
    SELECT event_id, count(*) AS stored FROM later_documents JOIN fields ON text = body
    WHERE ns = 'catalog_db.products' GROUP BY 1
)
SELECT event_id, coalesce(sent, 0) AS message_count, coalesce(stored, 0) AS document_count,
    CASE
        WHEN stored IS NULL THEN 'not_stored' WHEN sent IS NULL THEN 'not_on_topic'
        WHEN stored > sent THEN 'stored_too_often' ELSE 'ok'
    END AS verdict
FROM sent FULL JOIN stored USING (event_id)
WHERE event_id IS NOT NULL
