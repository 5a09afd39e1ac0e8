SELECT change_seq, ns, doc_id,
    CASE
        WHEN op_type = 'insert' AND was_present THEN 'insert_of_existing'
        WHEN op_type IN ('update', 'replace') AND NOT was_present THEN 'update_of_missing'
        WHEN op_type = 'delete' AND NOT was_present THEN 'delete_of_missing'
        WHEN NOT is_effective THEN 'no_document'
    END AS fault,
    previous_change_seq
FROM (
    SELECT *, lag(change_seq) OVER history AS previous_change_seq,
        coalesce(lag(op_type) OVER history <> 'delete', body IS NOT NULL) AS was_present
    FROM changes LEFT JOIN stored_documents USING (ns, doc_id)
    WINDOW history AS (PARTITION BY ns, doc_id ORDER BY change_seq)
)
WHERE fault IS NOT NULL
