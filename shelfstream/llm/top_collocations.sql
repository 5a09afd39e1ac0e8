WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS clause
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words FROM clauses),
openings AS (SELECT lang, unnest([words[place:place + 4] FOR place IN range(1, len(words) + 1)]) AS words FROM split),
ngrams AS (SELECT lang, unnest([words[:size] FOR size IN range(1, len(words) + 1)]) AS words FROM openings),
frequent AS (SELECT lang, words, count(*) AS f FROM ngrams GROUP BY ALL HAVING f >= 100),
inner_runs AS (
    SELECT lang, words[low:high] AS words, max(f) AS longer
    FROM frequent, range(1, 5) AS lows(low), range(2, 6) AS highs(high)
    WHERE low < high AND high <= len(frequent.words) AND high - low + 1 < len(frequent.words)
    GROUP BY ALL
),
cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent LEFT JOIN inner_runs USING (lang, words)
    WHERE coalesce(longer, 0) < f
),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
        ((1000::HUGEINT * a * n) // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, count(*) AS n FROM openings GROUP BY lang) USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
