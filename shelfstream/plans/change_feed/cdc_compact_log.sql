SELECT ns, doc_id, change_seq, op_type, changed_at, if(op_type = 'delete', NULL, full_document) AS full_document,
    count(*) OVER (PARTITION BY ns, doc_id) - 1 AS dropped_changes
FROM changes
QUALIFY change_seq = max(change_seq) FILTER (is_effective) OVER (PARTITION BY ns, doc_id)
