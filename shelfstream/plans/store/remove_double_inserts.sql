SELECT ns, doc_id, first_value(doc_id) OVER copies AS kept_doc_id, kept_doc_id <> doc_id AS is_removed,
    count(*) OVER copies AS copies
FROM later_documents LEFT JOIN fields ON text = body LEFT JOIN identities USING (text)
WINDOW copies AS (
    PARTITION BY ns, content, if(event_id IS NULL, doc_id, NULL) ORDER BY inserted_at, doc_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
