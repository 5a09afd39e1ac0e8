SELECT request_id, status_code, 'SUCCESS' AS result, 'brand-catalog:' || request_id AS message_id, event_type,
    'brand-catalog' AS source, event_id, NULL AS error_message, NULL AS error_time, NULL AS error_path
FROM bound_requests WHERE status_code = 200
UNION ALL
SELECT request_id, status_code, if(is_bound, 'INTERNAL_SERVER_ERROR', 'MALFORMED_JSON'), NULL, NULL, NULL, NULL,
    if(is_bound, 'Unexpected error occurred', 'Invalid or unreadable JSON request'),
    received_at, '/api/pubsub/publish'
FROM bound_requests WHERE status_code <> 200
