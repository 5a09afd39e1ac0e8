-- DuckDB maps case letter by letter, so the letters that become several are replaced first.
SELECT message_id AS source_message_id, 'relay:' || message_id AS message_id,
    upper(payload.replace('ß', 'ss').replace('ﬁ', 'fi').replace('ﬂ', 'fl').replace('ŉ', 'ʼn')) AS payload,
    0 AS attribute_count
FROM message_rows
