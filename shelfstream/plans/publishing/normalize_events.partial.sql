SELECT request_id, timestamp_text, display_name FROM bound_requests WHERE status_code = 200
