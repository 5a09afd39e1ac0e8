WITH RECURSIVE codes AS (
    SELECT DISTINCT brand_id,
        if(regexp_matches(enterprise_brand_code, '[^ \t\r\n]'), enterprise_brand_code, NULL) AS code
    FROM topic_events WHERE brand_id IS NOT NULL
),
reached(brand_id, other) AS (
    SELECT brand_id, brand_id FROM codes
    UNION
    SELECT reached.brand_id, b.brand_id FROM reached JOIN codes AS a ON a.brand_id = other JOIN codes AS b USING (code)
)
SELECT reached.brand_id, min(other) AS group_id, count(DISTINCT other) AS group_size, count(DISTINCT code) AS code_count
FROM reached JOIN codes ON codes.brand_id = other
GROUP BY 1
