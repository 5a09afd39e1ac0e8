SELECT consumer, count(*) AS row_count, sum(strlen(payload))::BIGINT AS byte_count
FROM (SELECT payload, unnest(['a', 'b']) AS consumer FROM message_rows)
GROUP BY 1
