SELECT request_id, status_code FROM bound_requests
