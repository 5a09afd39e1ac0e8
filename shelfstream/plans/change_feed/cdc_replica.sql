SELECT ns, doc_id, last_change_seq, body FROM replica
