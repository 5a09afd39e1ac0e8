SELECT destination, message_id, count(*) AS copies, payload
FROM (SELECT *, unnest(if(is_deliverable, ['feed_1', 'feed_2', 'feed_3'], ['nacked'])) AS destination FROM message_rows)
GROUP BY ALL
