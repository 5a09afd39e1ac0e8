SELECT ns, doc_id, (count(body) OVER history)::INTEGER AS version_number, written_at AS valid_from,
    lead(written_at) OVER history AS valid_to, lead(op_type) OVER history AS closed_by, body
FROM writes
WINDOW history AS (PARTITION BY ns, doc_id ORDER BY change_seq NULLS FIRST)
QUALIFY op_type <> 'delete'
