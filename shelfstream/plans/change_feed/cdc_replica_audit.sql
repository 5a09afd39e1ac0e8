WITH replayed AS (
    SELECT * FROM writes LEFT JOIN identities ON text = body
    WHERE change_seq IS NULL OR written_at < '2025-03-24T00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY ns, doc_id ORDER BY change_seq DESC NULLS LAST) = 1
)
SELECT ns, doc_id,
    CASE
        WHEN replayed.body IS NULL THEN 'missing_in_replica' WHEN later.body IS NULL THEN 'only_in_replica'
        ELSE 'different'
    END AS finding,
    change_seq AS last_change_seq
FROM replayed FULL JOIN (FROM later_documents LEFT JOIN identities ON text = body) AS later USING (ns, doc_id)
WHERE coalesce(replayed.content, replayed.body) IS DISTINCT FROM coalesce(later.content, later.body)
