SELECT subscription_name, message_id, attempts, last_delivered_at AS dead_at,
    if(is_deliverable, 'consumer_failed', 'unreadable') AS reason, payload
FROM attempts JOIN subscriptions USING (subscription_name) JOIN messages USING (message_id)
WHERE acks = 0 AND attempts >= coalesce(max_attempts, 5)
