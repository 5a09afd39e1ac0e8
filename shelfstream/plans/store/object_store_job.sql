SELECT doc_id, 'r' AS op, NULL AS message_id, inserted_at, body
FROM stored_documents WHERE ns = 'catalog_db.products'
UNION ALL
SELECT doc_id, 'c', message_id, publish_time, payload FROM ingested WHERE outcome = 'stored'
