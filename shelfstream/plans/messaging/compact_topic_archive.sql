SELECT if(publish_time < (SELECT max(publish_time) FROM messages) - INTERVAL 168 HOUR, 'archive', 'live') AS tier,
    (publish_time AT TIME ZONE 'UTC')::DATE AS publish_day, count(*) AS message_count,
    sum(byte_count)::BIGINT AS byte_count, sum(copies - 1)::BIGINT AS dropped_rows
FROM messages JOIN (SELECT message_id, count(*) AS copies FROM inbound_messages GROUP BY 1) USING (message_id)
GROUP BY 1, 2
