SELECT doc_id, coalesce(market_number, 0) AS market_number, op, change_seq, ts_ms, event_id, brand_id, status,
    business_priority, quality_rating, country, currency
FROM (
    SELECT *, floor(epoch_us(written_at) / 1000)::BIGINT AS ts_ms
    FROM (
        SELECT ns, doc_id, NULL AS change_seq, 'r' AS op, inserted_at AS written_at, body FROM stored_documents
        UNION ALL
        SELECT ns, doc_id, change_seq, CASE op_type WHEN 'insert' THEN 'c' WHEN 'delete' THEN 'd' ELSE 'u' END,
            changed_at, if(op_type = 'delete', NULL, full_document)
        FROM changes
    ) LEFT JOIN fields ON text = body
    WHERE ns = 'catalog_db.products' AND (op = 'd' OR text IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY change_seq DESC NULLS LAST) = 1
) LEFT JOIN markets USING (object_id)
WHERE op <> 'd'
