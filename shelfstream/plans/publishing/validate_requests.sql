SELECT request_id, 'VALIDATION_FAILED' AS error_code, 400 AS status_code,
    'Invalid request payload' AS error_message, list(field ORDER BY field) AS details
FROM bound_requests, (VALUES
    ('eventId', regexp_full_match(coalesce(event_id, ''), '[ \t\r\n]*')),
    ('eventType', regexp_full_match(coalesce(event_type, ''), '[ \t\r\n]*')),
    ('brandId', regexp_full_match(coalesce(brand_id, ''), '[ \t\r\n]*')),
    ('eventTimestamp', event_timestamp IS NULL),
    ('introducedDate', introduced_date
        IS DISTINCT FROM strftime(try_strptime(introduced_date, '%Y-%m-%d'), '%Y-%m-%d')),
    ('lastReviewedDate',
        last_reviewed_date IS DISTINCT FROM strftime(try_strptime(last_reviewed_date, '%Y-%m-%d'), '%Y-%m-%d')),
    ('storeCount', store_count < 0),
    ('onlineOnlySkuPercentage', online_only_sku_percentage NOT BETWEEN 0 AND 100)
) AS rules(field, fails)
WHERE is_bound AND fails
GROUP BY request_id
