"""Test count transducers and collocations against brute-force counts. All text is synthetic."""

import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstream.llm import collocations, count_automata, phrase_counts
from shelfstream.llm.count_automata import build, compose, to_final_weights, union
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, words_of

PHRASES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=3).map(tuple),
    min_size=1,
    max_size=25,
)
COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "occurrences",
    "left_count",
    "right_count",
    "lang_words",
    "score",
]


def transducer(phrases: list[tuple]):
    rows = np.array([(*phrase, 0, 0)[:3] for phrase in sorted(phrases)], np.int32)
    return build(rows, np.ones(len(rows), np.int64))


def count_prefixes(phrases: list[tuple]) -> Counter:
    return Counter(
        phrase[:size] for phrase in phrases for size in range(1, len(phrase) + 1)
    )


def as_dict(rows: np.ndarray, weights: np.ndarray) -> dict:
    return {
        tuple(filter(None, row)): weight
        for row, weight in zip(rows.tolist(), weights.tolist())
    }


@settings(deadline=None)
@given(PHRASES, st.integers(1, 30))
def test_transducer_is_minimal_for_any_block_size(phrases, block_size):
    counts = count_prefixes(phrases)
    with patch.object(count_automata, "BLOCK_PHRASES", block_size):
        fst = transducer(phrases)
    suffix_sets = {
        frozenset(
            (key[len(prefix) :], count)
            for key, count in counts.items()
            if key[: len(prefix)] == prefix != key
        )
        for prefix in [(), *counts]
    }
    assert as_dict(*union([fst], 3)) == counts and fst.start + 1 == len(suffix_sets)


@settings(deadline=None)
@given(PHRASES, PHRASES, st.integers(1, 4))
def test_union_sums_counts_and_compose_looks_up_counts(
    left_phrases, right_phrases, min_count
):
    fsts = [transducer(left_phrases), transducer(right_phrases)]
    counts = count_prefixes(left_phrases + right_phrases)
    assert as_dict(*union(fsts, 3, min_count)) == {
        key: count for key, count in counts.items() if count >= min_count
    }
    assert as_dict(*to_final_weights(*union(fsts, 3))) == Counter(
        left_phrases + right_phrases
    )
    lookup_keys = count_prefixes(left_phrases)
    assert as_dict(*compose(*fsts, 3)) == {
        key: count
        for key, count in count_prefixes(right_phrases).items()
        if key in lookup_keys
    }


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    counts, scored_by_lang = Counter(), {}
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment, frequency in Counter(
            re.split(r"[.,;:!?\x0A-\x0D]", text or "")
        ).items():
            words = words_of(segment, lower=True)
            counts[lang, ()] += len(words) * frequency
            for size in range(1, 6):
                for start in range(len(words) - size + 1):
                    counts[lang, tuple(words[start : start + size])] += frequency
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + (start > 0))
        if count >= counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - nested:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (i, counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        score, _, left, right = min(
            (1000 * count * total // (split[1] * split[2]), *split) for split in splits
        )
        scored_by_lang.setdefault(lang, []).append(
            (-score, -count, " ".join(words), left, right, total)
        )
    return [
        (lang, rank, phrase, -count, left, right, total, -score)
        for lang, scored_phrases in sorted(scored_by_lang.items())
        for rank, (score, count, phrase, left, right, total) in enumerate(
            sorted(scored_phrases)[:top_k], 1
        )
    ]


def run_collocation_mining(
    spark, rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    docs_df = spark.createDataFrame(
        rows, "doc_id LONG, text STRING, lang STRING"
    ).coalesce(3)
    docs_df = docs_df.selectExpr(
        "*", *[f"1 AS `{name}`" for name in (*CONFLICTING_COLUMNS, "count", "phrase")]
    )
    result_df = collocations.get_top_collocations(
        collocations.find_collocations(docs_df, min_count), top_k
    )
    return sorted(map(tuple, result_df.select(COLUMNS).collect()))


@pytest.mark.parametrize(("fan_out", "table_bits"), [(256, 1 << 20), (2, 64)])
def test_collocations_match_reference_across_fan_out_and_table_size(
    spark, monkeypatch, fan_out, table_bits
):
    monkeypatch.setattr(phrase_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(phrase_counts, "PAIR_TABLE_BITS", table_bits)
    monkeypatch.setattr(phrase_counts, "RANGE_BYTES", 320_000)
    rng = random.Random(1)
    words = [
        "the",
        "The",
        "of the",
        "É",
        "é",
        "😀",
        "￮",
        "a\x00",
        "new york",
        "in the long run",
        "x,",
        "y\n",
        "\tz",
    ]
    languages = ["en", "en", "en", None, "und", "", "the of"]
    rows = [
        (n, " ".join(rng.choices(words, k=rng.randrange(90))), rng.choice(languages))
        for n in range(300)
    ]
    rows += (
        [(*row, "odd") for row in edge_case_rows()]
        + rows[:5]
        + [(7, "so it goes on and on and on! " * 110_000, "long")]
    )
    assert run_collocation_mining(spark, rows, 4, 400) == reference_collocations(
        rows, 4, 400
    )


def test_empty_input_or_text_without_words_returns_no_rows(spark):
    assert (
        run_collocation_mining(spark, [], 1, 10)
        == run_collocation_mining(spark, [(1, None, None), (2, " .", "en")], 1, 10)
        == []
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 10**14 + 3
    total = 9 * 10**15 + 1
    split_rows = [
        ("en", "a b", phrase_count, 1, side, count)
        for side, count in enumerate([left, right])
    ]
    scored_df = collocations._score_weakest_splits(
        spark.createDataFrame(
            split_rows,
            "lang STRING, phrase STRING, occurrences LONG, cut INT, side INT, count LONG",
        ),
        spark.createDataFrame([("en", total)], "lang STRING, lang_words LONG"),
    )
    assert scored_df.first().score == 1000 * phrase_count * total // (left * right)
