"""Test the batch helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstream.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    sort_and_deduplicate_lists,
)
from shelfstream.llm.frequencies import get_frequency_levels, count_tokens
from shelfstream.llm.identity import deduplicate_by_id
from shelfstream.llm.packed import partition_records, make_records, unpack
from shelfstream.llm.runtime import select_texts
from shelfstream.llm.words import split_terms, split_words
from tests.llm.corpus import documents, count_row_tuples, words_of

TEXTS = st.lists(
    st.none() | st.text("aB é😀\t\n\r\x0b\x00\x1c .", max_size=40), max_size=6
)


def spans_to_lists(spans) -> list[list[str]]:
    strings = spans.strings().to_pylist()
    return [strings[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_words_lines_and_hashes(texts, lower):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    assert spans_to_lists(words) == [words_of(text, lower) for text in texts]
    assert lower or spans_to_lists(words.lines()) == [
        (text or "").split("\n") for text in texts
    ]
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))
    assert words.code_points().tolist() == list(map(len, strings))


def test_long_words_that_differ_anywhere_hash_differently():
    words = [
        "a" * 100,
        *("a" * i + "b" + "a" * (99 - i) for i in range(100)),
        "a" * 101,
        "a" * 100 + "\0",
    ]
    assert len(set(split_words(pa.array(words)).hashes())) == len(words)


def test_terms_ignore_case_and_punctuation():
    text = "¿Qué? “ÜBER”—don’t «stop»,x_1 東京。大阪"
    assert spans_to_lists(split_terms(pa.array([text, None]))) == [
        re.findall(r"[^\W_]+", text.lower()),
        [],
    ]


@given(st.lists(st.lists(st.integers(0, 5), max_size=8), max_size=6))
@settings(deadline=None)
def test_sorts_and_deduplicates_lists(lists):
    values, offsets = sort_and_deduplicate_lists(
        np.array(sum(lists, []), np.int64),
        sizes_to_offsets(np.array([*map(len, lists)], int)),
    )
    assert [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        sorted({*x}) for x in lists
    ]


def test_slice_by_size_does_not_split_items():
    assert list(slice_by_size(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_partitioned_records_round_trip_by_shard():
    dtype = np.dtype([("number", "<i8"), ("pair", "<u2", (2,))])
    for count in (0, 5, 3_000):
        records = make_records(dtype, number=np.arange(count) - 2, pair=[7, 9])
        partitioned = partition_records(records, np.arange(count) % 3)
        assert partitioned["shard"].to_pylist() == [0, 1, 2][:count]
        for shard, blob in enumerate(partitioned["records"]):
            assert np.array_equal(unpack([blob], dtype), records[shard::3])


def test_token_counts_cover_all_partitions(spark):
    texts_df = select_texts(
        documents(
            spark, [(n, f"often often often often some rare{n}") for n in range(64)]
        )
    )
    frequency_table = count_tokens(
        texts_df, lambda column: split_words(column).hashes()
    ).value
    assert get_frequency_levels(
        frequency_table, split_words(pa.array(["often some rare7"])).hashes()
    ).tolist() == [48, 36, 0]


def test_deduplicate_by_id_preserves_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (1, None),
            (2, "c"),
            (2, "c"),
            (None, "d"),
            (None, "d"),
            (3, None),
        ],
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_tuples(deduplicated_df, "doc_id", "text") == {
        (1, "b"): 1,
        (2, "c"): 1,
        (None, "d"): 2,
        (3, None): 1,
    }
