SELECT message_id, doc_id FROM ingested WHERE outcome = 'conflict'
