SELECT message_id, publish_time, supplied_id, 'catalog_db.products' AS ns, doc_id
FROM ingested WHERE outcome <> 'rejected'
