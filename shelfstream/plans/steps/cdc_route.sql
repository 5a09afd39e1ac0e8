SELECT change_seq, 'cdc.' || ns AS topic, doc_id AS ordering_key,
    CASE op_type WHEN 'insert' THEN 'c' WHEN 'delete' THEN 'd' ELSE 'u' END AS op
FROM changes
