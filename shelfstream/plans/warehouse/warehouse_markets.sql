SELECT message_id, market_number, coalesce(channel_number, 0) AS channel_number, brand_id, country, currency, channel
FROM topic_events JOIN markets USING (object_id) LEFT JOIN channels USING (object_id, market_number)
