SELECT brand_id, country, if(count(locale) = 0, 'no_locale', 'incomplete') AS gap, status
FROM current_brands AS b JOIN countries USING (object_id)
    LEFT JOIN locales AS l ON l.object_id = b.object_id AND ends_with(locale, '_' || country)
GROUP BY brand_id, country, status
HAVING count(*) FILTER (regexp_matches(marketing_name, '[^ \t\r\n]') AND regexp_matches(tagline, '[^ \t\r\n]')) = 0
