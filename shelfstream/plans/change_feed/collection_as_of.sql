SELECT ns, doc_id, written_at,
    (ns, doc_id) IN (SELECT (ns, doc_id) FROM changes WHERE changed_at >= '2025-03-17T00:00:00Z') AS changed_later, body
FROM writes
WHERE change_seq IS NULL OR written_at < '2025-03-17T00:00:00Z'
QUALIFY row_number() OVER (PARTITION BY ns, doc_id ORDER BY change_seq DESC NULLS LAST) = 1 AND body IS NOT NULL
