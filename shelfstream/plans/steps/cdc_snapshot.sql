SELECT ns, doc_id, 'r' AS op, inserted_at AS changed_at, body FROM stored_documents
