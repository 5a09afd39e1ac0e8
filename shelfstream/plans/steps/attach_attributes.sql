SELECT 'brand-catalog:' || request_id AS message_id, received_at AS publish_time, event_type, 'brand-catalog' AS source
FROM bound_requests WHERE status_code = 200
