SELECT request_id, 'cdc.catalog_db.products' AS topic, 'c' AS op,
    sha256('catalog_db.products/brand-catalog:' || request_id)[:24] AS doc_id,
    event_id, event_type, timestamp_text, brand_id, business_priority, quality_rating
FROM bound_requests WHERE status_code = 200
