SELECT ns, doc_id, supplied_id IS NULL AS id_added,
    1 + count(*) FILTER (len(steps) = 1 AND pointer <> '/_id')::INTEGER AS root_key_count,
    id_added::INTEGER + count(*) FILTER (json_type IN ('string', 'number', 'boolean'))::INTEGER AS value_count
FROM stored_documents JOIN objects ON text = body JOIN identities USING (text) JOIN typed_nodes USING (object_id)
GROUP BY 1, 2, 3
