WITH claims AS (
    SELECT message_id, supplied_id AS doc_id, content,
        first_value(message_id) OVER arrivals AS first_message_id, first_value(content) OVER arrivals AS first_content
    FROM messages JOIN identities ON text = payload
    WHERE supplied_id IS NOT NULL
    WINDOW arrivals AS (PARTITION BY supplied_id ORDER BY publish_time, message_id)
),
held AS (
    SELECT doc_id, coalesce(content, body) AS stored_content
    FROM stored_documents LEFT JOIN identities ON text = body WHERE ns = 'catalog_db.products'
)
SELECT message_id, doc_id, if(stored_content IS NULL, first_message_id, NULL) AS holder_message_id,
    content = coalesce(stored_content, first_content) AS same_content
FROM claims LEFT JOIN held USING (doc_id)
WHERE message_id IS DISTINCT FROM holder_message_id
