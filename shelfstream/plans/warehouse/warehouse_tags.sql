SELECT brand_id,
    CASE steps[-2] WHEN 'segments' THEN 'segment' WHEN 'standardFitTypes' THEN 'fit'
        ELSE 'certification' END AS tag_kind,
    as_string AS tag, min(steps[-1]::INTEGER) + 1 AS first_position,
    count(*) OVER (PARTITION BY tag_kind, tag) AS brands_with_tag
FROM current_brands JOIN layout_nodes USING (object_id)
WHERE fits AND place IN (
    '/brand/segments/*', '/brand/fitCapabilities/standardFitTypes/*', '/brand/compliance/certifications/*'
)
GROUP BY 1, 2, 3
