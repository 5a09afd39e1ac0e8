SELECT subscription_name, message_id, attempts + 1 AS attempt,
    CASE is_deliverable WHEN true THEN 'recovered' WHEN false THEN 'failed' ELSE 'expired' END AS result,
    last_delivered_at
FROM attempts LEFT JOIN messages USING (message_id)
WHERE acks = 0
