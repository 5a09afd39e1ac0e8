SELECT source,
    CASE WHEN object_id IS NULL THEN 400 WHEN s['eventType'] IS NULL THEN 500 ELSE 200 END AS publish_status,
    is_object AS ingest_accepts, is_deliverable AS subscribe_accepts,
    count(*) AS message_count, min(message_id) AS example_message_id
FROM messages LEFT JOIN bound_objects ON text = payload LEFT JOIN bound_maps USING (object_id)
GROUP BY 1, 2, 3, 4
