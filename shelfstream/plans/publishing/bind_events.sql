SELECT * EXCLUDE (received_at, payload, display_name, last_reviewed_date, status_code, timestamp_text)
FROM bound_requests
