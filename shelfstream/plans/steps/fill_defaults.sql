WITH defaulted AS (
    SELECT object_id, s['sourceSystem'] AS source_system, string_split(pattern, '/')[-1] AS key
    FROM bound_maps, layout
    WHERE zero[string_split(pattern, '/')[-2]] IS NOT NULL
        AND CASE kind WHEN 'boolean' THEN b[key] IS NULL WHEN 'int' THEN i[key] IS NULL
            WHEN 'double' THEN d[key] IS NULL END
)
SELECT source_system, lower(regexp_replace(key, '([A-Z])', '_\1', 'g')) AS field, count(*) AS request_count
FROM request_objects JOIN bound_objects USING (text) JOIN defaulted USING (object_id)
GROUP BY 1, 2
