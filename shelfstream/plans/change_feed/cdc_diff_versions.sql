SELECT ns, doc_id, CASE WHEN old.body IS NULL THEN 'c' WHEN new.body IS NULL THEN 'd' ELSE 'u' END AS op,
    'cdc.' || ns AS topic, new.body AS after_body
FROM (FROM stored_documents LEFT JOIN identities ON text = body) AS old
    FULL JOIN (FROM later_documents LEFT JOIN identities ON text = body) AS new USING (ns, doc_id)
WHERE coalesce(old.content, old.body) IS DISTINCT FROM coalesce(new.content, new.body)
