WITH updates AS (
    SELECT change_seq, ns, doc_id, old.object_id AS old_id, new.object_id AS new_id
    FROM (SELECT *, lag(body) OVER (PARTITION BY ns, doc_id ORDER BY change_seq NULLS FIRST) AS before FROM writes)
        JOIN objects AS old ON old.text = before JOIN objects AS new ON new.text = body
    WHERE op_type IN ('update', 'replace')
),
spelled AS (
    SELECT object_id, steps, pointer, json_type, as_string,
        regexp_replace(json_normalize(value), '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g') AS content
    FROM typed_nodes
),
paired AS (
    SELECT change_seq, pointer, ns, doc_id, steps, old.as_string AS old_text, new.as_string AS new_text,
        old.content AS old_content, new.content AS new_content,
        coalesce(old.json_type = 'object' AND new.json_type = 'object', false) AS descends
    FROM (FROM updates JOIN spelled ON object_id = old_id) AS old
        FULL JOIN (FROM updates JOIN spelled ON object_id = new_id) AS new
            USING (change_seq, ns, doc_id, pointer, steps)
)
SELECT change_seq, pointer AS json_path, ns, doc_id,
    CASE WHEN old_content IS NULL THEN 'added' WHEN new_content IS NULL THEN 'removed' ELSE 'changed' END AS delta,
    old_text, new_text
FROM paired
WHERE NOT descends AND old_content IS DISTINCT FROM new_content AND NOT EXISTS (
    FROM paired AS above
    WHERE above.change_seq = paired.change_seq AND NOT above.descends
        AND starts_with(paired.pointer, above.pointer || '/')
)
