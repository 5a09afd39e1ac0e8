SELECT ns, doc_id, inserted_at, body
FROM stored_documents
QUALIFY row_number() OVER (PARTITION BY ns ORDER BY inserted_at, doc_id) = 1
