SELECT request_id, received_at, status_code, 'SUCCESS' AS result, 'brand-catalog:' || request_id AS message_id
FROM bound_requests WHERE status_code = 200
