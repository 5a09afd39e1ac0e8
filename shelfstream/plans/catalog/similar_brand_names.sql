-- DuckDB counts edits in bytes, so each character of a pair of names is first given a one-byte stand-in.
WITH names AS (
    SELECT brand_id, regexp_extract_all(trim(lower(replace(display_name, 'İ', 'i̇')), ' '), '(?s).') AS letters
    FROM current_brands WHERE len(letters) >= 6
),
pairs AS (
    SELECT a.brand_id AS brand_id_a, b.brand_id AS brand_id_b, list_distinct(a.letters || b.letters) AS alphabet,
        a.letters AS one, b.letters AS other
    FROM names AS a JOIN names AS b ON a.brand_id < b.brand_id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT brand_id_a, brand_id_b, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
)::INTEGER AS distance
FROM pairs WHERE distance <= 2
