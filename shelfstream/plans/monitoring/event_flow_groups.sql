WITH RECURSIVE links AS (
    SELECT message_id, link
    FROM (SELECT message_id, unnest(['m' || message_id, 't' || trace_id, 'c' || correlation_id]) AS link
        FROM topic_events)
    WHERE regexp_matches(link, '(?s)^m|..*[^ \t\r\n]')
),
flows(link, flow_id) USING KEY (link) AS (
    SELECT link, min(message_id) FROM links GROUP BY 1
    UNION ALL
    SELECT b.link, min(flows.flow_id)
    FROM flows JOIN links AS a USING (link) JOIN links AS b USING (message_id)
        JOIN recurring.flows AS known ON known.link = b.link AND flows.flow_id < known.flow_id
    GROUP BY 1
)
SELECT message_id, flow_id, count(*) OVER flow AS flow_size, min(publish_time) OVER flow AS flow_start
FROM topic_events JOIN flows ON link = 'm' || message_id
WINDOW flow AS (PARTITION BY flow_id)
