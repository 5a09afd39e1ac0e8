SELECT 'mirror:' || message_id AS message_id, payload, 0 AS attribute_count FROM message_rows
