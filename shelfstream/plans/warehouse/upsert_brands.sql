WITH newer AS (
    SELECT e.brand_id, if(r.brand_id IS NULL, 'inserted', 'updated') AS action, e.event_id, e.event_time,
        e.display_name, e.brand_category, e.status, e.business_priority, e.quality_rating
    FROM current_brands AS e LEFT JOIN brand_registry AS r ON r.brand_id = e.brand_id
    WHERE r.event_time IS NULL OR e.event_time > r.event_time
)
SELECT * FROM newer
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM brand_registry ANTI JOIN newer USING (brand_id)
