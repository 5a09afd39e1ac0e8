SELECT doc_id, publish_time AS inserted_at, message_id
FROM ingested WHERE outcome <> 'rejected'
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY publish_time, message_id) = 1
