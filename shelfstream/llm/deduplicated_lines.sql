WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, number::INTEGER AS number, parts[number + 1] AS line, row_number() OVER (ORDER BY doc_id, number) AS place
    FROM split, unnest(range(len(parts))) AS numbers(number)
), sets AS (
    SELECT
        place,
        list_distinct(regexp_extract_all(
            translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        )) AS words
    FROM lines
), members AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM sets
), matched AS (
    SELECT later.place
    FROM members AS later JOIN members AS earlier ON later.word = earlier.word AND earlier.place < later.place
    WHERE 100 * least(later.size, earlier.size) >= 80 * greatest(later.size, earlier.size)
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 100 * count(*) >= 80 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT *, place IN (SELECT place FROM matched) AS removed FROM lines
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text,
    count(*)::INTEGER AS n_lines,
    coalesce(list(number ORDER BY number) FILTER (removed), []) AS removed_lines
FROM judged
GROUP BY doc_id
