WITH mentions AS (
    SELECT DISTINCT object_id, if(steps[3] = 'logo', 'logo', 'gallery') AS asset_role, as_string AS url
    FROM layout_nodes
    WHERE fits AND place IN ('/brand/digitalAssets/logo/url', '/brand/digitalAssets/brandGallery/*/url')
)
SELECT brand_id, asset_role, url, count(*) AS event_count, min(event_time) AS first_seen,
    max(event_time) AS last_seen, bool_or(message_id IN (SELECT message_id FROM current_brands)) AS in_use
FROM topic_events JOIN mentions USING (object_id)
WHERE brand_id IS NOT NULL
GROUP BY 1, 2, 3
