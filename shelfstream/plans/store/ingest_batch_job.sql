SELECT origin, origin_id, doc_id, inserted_at, brand_id, body
FROM (
    SELECT 'existing' AS origin, doc_id AS origin_id, doc_id, inserted_at, body
    FROM stored_documents WHERE ns = 'catalog_db.products'
    UNION ALL
    SELECT 'message', message_id, doc_id, publish_time, payload FROM ingested WHERE outcome = 'stored'
) LEFT JOIN fields ON text = body
