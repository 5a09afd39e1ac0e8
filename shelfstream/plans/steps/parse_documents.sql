SELECT message_id, publish_time, outcome <> 'rejected' AS is_object, supplied_id FROM ingested
