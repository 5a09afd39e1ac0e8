SELECT subscription_name, message_id, deadline,
    count(DISTINCT delivery_id) FILTER (delivered_at <= deadline) AS attempts
FROM (SELECT *, publish_time + INTERVAL 10 MINUTE AS deadline FROM owed)
    LEFT JOIN deliveries USING (subscription_name, message_id)
GROUP BY 1, 2, 3
HAVING count(*) FILTER (outcome = 'ack' AND coalesce(settled_at, delivered_at) <= deadline) = 0
