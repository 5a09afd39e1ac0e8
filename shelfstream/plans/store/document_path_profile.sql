SELECT ns, pattern AS json_path, json_type, count(*) AS value_count, count(DISTINCT doc_id) AS document_count,
    document_count / max(documents) AS document_share
FROM (SELECT *, count(*) OVER (PARTITION BY ns) AS documents FROM later_documents)
    JOIN objects ON text = body JOIN typed_nodes USING (object_id)
WHERE pointer <> ''
GROUP BY 1, 2, 3
