SELECT message_id, outcome, supplied_id,
    if(outcome = 'stored', doc_id, NULL) AS doc_id, if(outcome = 'stored', payload, NULL) AS body
FROM ingested
