SELECT 'cdc.' || ns AS topic, doc_id, change_seq, op, floor(epoch_us(written_at) / 1000)::BIGINT AS ts_ms,
    text IS NOT NULL AS has_after, brand_id, status
FROM (
    SELECT ns, doc_id, NULL AS change_seq, 'r' AS op, inserted_at AS written_at, body FROM stored_documents
    UNION ALL
    SELECT ns, doc_id, change_seq, CASE op_type WHEN 'insert' THEN 'c' WHEN 'delete' THEN 'd' ELSE 'u' END,
        changed_at, if(op_type = 'delete', NULL, full_document)
    FROM changes
) LEFT JOIN fields ON text = body
