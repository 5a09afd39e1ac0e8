SELECT subscription_name, attempts, count(*) AS message_count,
    count(*) FILTER (acks > 0) AS acknowledged, count(*) FILTER (acks > 1) AS acknowledged_again,
    max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY subscription_name ORDER BY attempts) AS share FROM attempts)
GROUP BY 1, 2
