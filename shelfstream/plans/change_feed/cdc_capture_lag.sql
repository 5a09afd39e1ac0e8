SELECT ns, (changed_at AT TIME ZONE 'UTC')::DATE AS change_day,
    count(*) FILTER (op_type = 'insert') AS inserts,
    count(*) FILTER (op_type IN ('update', 'replace')) AS updates,
    count(*) FILTER (op_type = 'delete') AS deletes,
    count(*) FILTER (lag_ms > 1000) AS slow_changes,
    list(lag_ms ORDER BY lag_ms)[(count(lag_ms) * 95 + 99) // 100] AS p95_lag_ms, max(lag_ms) AS max_lag_ms
FROM (SELECT *, floor((epoch_us(captured_at) - epoch_us(changed_at)) / 1000)::BIGINT AS lag_ms FROM changes)
GROUP BY 1, 2
