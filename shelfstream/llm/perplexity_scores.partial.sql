WITH split AS (
    SELECT
        doc_id,
        -- CRC-32 of the id's digits: each step takes in one byte, or else shifts out one bit.
        xor(4294967295, list_reduce(
            flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, byte: if(byte > 0, xor(crc, byte), xor(crc >> 1, (crc & 1) * 3988292384)),
            4294967295
        )) % 7 = 2 AS held_out,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), tokens AS (
    -- No word is a space, so that stands for the end.
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM split
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
