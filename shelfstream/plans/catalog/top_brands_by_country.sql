SELECT country, row_number() OVER (PARTITION BY country ORDER BY quality_rating DESC, brand_id)::INTEGER AS place,
    brand_id, display_name, quality_rating
FROM current_brands JOIN countries USING (object_id)
WHERE status = 'ACTIVE' AND quality_rating IS NOT NULL
QUALIFY place <= 10
