SELECT message_id, publish_time, payload, encode(payload) = coalesce(message_data, ''::BLOB) AS is_valid_utf8,
    byte_count, attribute_type AS event_type, source,
    coalesce(cardinality(attributes), 0)::INTEGER AS attribute_count
FROM message_rows
