SELECT doc_id, inserted_at, event_id, event_type, event_timestamp, brand_id, display_name, business_priority,
    quality_rating, len(list_distinct(json_keys(text)))::INTEGER AS root_key_count
FROM stored_documents LEFT JOIN fields ON text = body
WHERE ns = 'catalog_db.products'
