"""Test substring deduplication against a reference that indexes every window. All texts are synthetic."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfstream.llm.substring_dedup import choose_prefixes, remove_repeated_passages
from shelfstream.llm.suffix_trees import SuffixTree
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    max_text_by_id,
    edge_case_rows,
    generate_text,
    words_of,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> Counter:
    first_doc_by_window, results = {}, Counter()
    for doc_id, text in [
        *max_text_by_id(rows).items(),
        *[row for row in rows if row[0] is None],
    ]:
        words, span_end, removed_mask = words_of(text), 0, []
        for pos in range(len(words)):
            is_valid_window = doc_id is not None and pos + window <= len(words)
            if (
                is_valid_window
                and first_doc_by_window.setdefault(
                    " ".join(words[pos : pos + window]), doc_id
                )
                < doc_id
            ):
                span_end = pos + window
            removed_mask.append(pos < span_end)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        results[
            doc_id,
            len(words),
            sum(removed_mask),
            spans,
            " ".join(
                word for word, is_removed in zip(words, removed_mask) if not is_removed
            ),
        ] += 1
    return results


def run_substring_dedup(spark, rows: list[tuple], window: int) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(map(tuple, row.removed)),
            " ".join(words_of(row.text)),
        )
        for row in remove_repeated_passages(documents(spark, rows), window).collect()
    )


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    shared_passage = generate_text(1, 120)
    short_passage = generate_text(2, 49)
    texts = [
        apply_random_edits(generate_text(3, 400), seed, seed % 6) for seed in range(30)
    ]
    texts += [
        f"{generate_text(seed, seed)} {shared_passage}\n{generate_text(-seed, 9)}"
        for seed in range(10, 130)
    ]
    texts += [f"a{seed} {short_passage} b{seed}" for seed in range(40)] + [
        shared_passage.replace(" ", " \t\n"),
        shared_passage.upper(),
    ]
    texts += [
        "la " * 49,
        "la " * 300,
        "la " * 50,
        "la di " * 90,
        "di la " * 25,
        generate_text(4, 60) * 3,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(), (2**62, generate_text(905, 55))]
    assert run_substring_dedup(spark, rows, 50) == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize("window", [1, 7, 13])
def test_matches_reference_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    assert run_substring_dedup(spark, rows, window) == reference_substring_dedup(
        rows, window
    )


def test_preserves_whitespace_around_removed_span_in_large_text(spark):
    long_text = " ".join(f"word{i}" for i in range(300_000))
    rows = [(1, long_text), (2, f" Head\n\nline {long_text}\n tail\tend ")]
    first, second = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert (first.text, first.removed) == (long_text, [])
    assert (second.text, second.n_removed, second.removed) == (
        " Head\n\nline tail\tend ",
        300_000,
        [(2, 300_002)],
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_substring_dedup(spark, [], 50)


def test_extends_prefix_until_suffix_count_fits_capacity(spark):
    stems = [
        (1, 10, 20, 4),
        (2, 11, 21, 6),
        (3, 11, 22, 6),
        (4, 11, 23, 7),
        (5, 11, 23, 25),
    ]
    stems_df = spark.createDataFrame(
        stems, "stem LONG, prefix_1 INT, prefix_2 INT, n_suffixes LONG"
    )
    prefixes_df = choose_prefixes(stems_df, window=12, capacity=10)
    assert sorted(prefixes_df.collect()) == [
        (1, 10, 1),
        (2, 21, 1),
        (3, 22, 1),
        (4, 4, 1),
        (5, 5, 3),
    ]


@given(
    st.lists(
        st.lists(st.integers(1, 2), min_size=4, max_size=4), min_size=1, max_size=12
    ),
    st.integers(0, 4),
)
def test_suffixes_share_node_iff_prefixes_match(suffixes, depth):
    nodes = SuffixTree(np.array(suffixes)).nodes_at(depth).tolist()
    prefixes = [tuple(suffix[:depth]) for suffix in suffixes]
    assert len(set(zip(nodes, prefixes))) == len(set(nodes)) == len(set(prefixes))
