SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS request_count,
    count(*) FILTER (status_code = 200) AS published,
    count(*) FILTER (status_code = 400) AS malformed,
    count(*) FILTER (status_code = 500) AS untyped,
    (malformed + untyped) / request_count AS error_rate,
    sum(coalesce(strlen(payload), 0))::BIGINT AS byte_count,
    max(coalesce(strlen(payload), 0)) AS max_bytes
FROM bound_requests
GROUP BY 1
