WITH latencies AS (
    SELECT change_seq, (changed_at AT TIME ZONE 'UTC')::DATE AS insert_day,
        min((epoch_us(changed_at) - epoch_us(publish_time)) // 1000) AS latency
    FROM changes LEFT JOIN fields AS f ON f.text = full_document
        LEFT JOIN topic_events AS e ON e.event_id = f.event_id AND publish_time <= changed_at
    WHERE op_type = 'insert' AND ns = 'catalog_db.products'
    GROUP BY 1, 2
)
SELECT insert_day, count(*) AS insert_count, count(latency) AS matched,
    list(latency ORDER BY latency)[(matched + 1) // 2] AS p50_ms,
    list(latency ORDER BY latency)[(matched * 99 + 99) // 100] AS p99_ms, max(latency) AS max_ms
FROM latencies
GROUP BY 1
