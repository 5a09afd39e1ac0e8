SELECT 'cdc.' || ns AS topic, doc_id, 'c' AS op, floor(epoch_us(inserted_at) / 1000)::BIGINT AS ts_ms
FROM stored_documents
