SELECT request_id, status_code, if(is_bound, 'INTERNAL_SERVER_ERROR', 'MALFORMED_JSON') AS error_code,
    if(is_bound, 'Unexpected error occurred', 'Invalid or unreadable JSON request') AS error_message,
    received_at AS error_time, '/api/pubsub/publish' AS error_path, NULL::VARCHAR[] AS details, payload
FROM bound_requests WHERE status_code <> 200
