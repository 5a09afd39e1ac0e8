SELECT grouping(brand_category, ownership_type, status)::INTEGER AS totalled, brand_category, ownership_type, status,
    count(*) AS brand_count, count(*) FILTER (is_custom_fit_supported) AS custom_fit_count,
    avg(quality_rating) AS avg_rating, sum(store_count)::BIGINT AS store_total
FROM current_brands
GROUP BY CUBE (brand_category, ownership_type, status)
HAVING count(*) > 0
