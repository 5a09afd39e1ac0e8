WITH products AS (FROM later_documents WHERE ns = 'catalog_db.products'),
offered AS (
    SELECT * FROM topic_events JOIN identities USING (text)
        ANTI JOIN (SELECT event_id FROM products JOIN fields ON text = body) USING (event_id)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY publish_time, message_id) = 1
)
SELECT event_id, message_id, publish_time,
    CASE
        WHEN supplied_id IS NULL THEN 'stored'
        WHEN supplied_id IN (SELECT doc_id FROM products)
            OR row_number() OVER (PARTITION BY supplied_id ORDER BY publish_time, message_id) > 1 THEN 'conflict'
        ELSE 'stored'
    END AS outcome,
    brand_id
FROM offered
