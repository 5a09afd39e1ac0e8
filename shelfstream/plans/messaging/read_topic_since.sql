SELECT message_id, publish_time, payload FROM message_rows WHERE publish_time >= '2025-03-10T00:00:00Z'
