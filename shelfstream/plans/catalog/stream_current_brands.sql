SELECT brand_id, message_id, event_time, display_name, status, business_priority, quality_rating, event_count
FROM current_brands JOIN (SELECT brand_id, count(*) AS event_count FROM topic_events GROUP BY 1) USING (brand_id)
