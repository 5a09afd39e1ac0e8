SELECT brand_id, locale, split_part(locale, '_', 1) AS language,
    if(contains(locale, '_'), locale[strpos(locale, '_') + 1:], NULL) AS region, marketing_name, tagline
FROM current_brands JOIN locales USING (object_id)
