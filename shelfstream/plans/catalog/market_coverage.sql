WITH offers AS (
    FROM current_brands JOIN markets USING (object_id) LEFT JOIN channels USING (object_id, market_number)
    WHERE status = 'ACTIVE' AND country IS NOT NULL
)
SELECT CASE grouping(country, channel) WHEN 0 THEN 'channel' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    country, channel, count(DISTINCT brand_id) AS brand_count,
    count(DISTINCT brand_id) FILTER (is_exclusive) AS exclusive_count
FROM offers
GROUP BY ROLLUP (country, channel)
HAVING level <> 'channel' OR channel IS NOT NULL
