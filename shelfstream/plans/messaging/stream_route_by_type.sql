SELECT nullif(attribute_type, '') AS route, (publish_time AT TIME ZONE 'UTC')::DATE AS publish_day,
    count(*) AS row_count, sum(byte_count)::BIGINT AS byte_count
FROM message_rows
GROUP BY 1, 2
