import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from shelfstream.llm import line_dedup, line_filters
from shelfstream.llm.line_dedup import dedupe_lines
from shelfstream.llm.packed import pack, make_records
from shelfstream.operators import groups
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    max_text_by_id,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.results import assert_same_rows, collect_rows


def reference_line_dedup(rows: list[tuple], threshold: Fraction) -> list[dict]:
    seen_word_sets, result = [], []
    for doc_id, text in [
        *max_text_by_id(rows).items(),
        *((None, text or "") for doc_id, text in rows if doc_id is None),
    ]:
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if doc_id is not None and (words := set(words_of(line, lower=True))):
                overlaps = (
                    (len(words & other), len(words) + len(other))
                    for other in seen_word_sets
                )
                removed += [line_no] * any(
                    overlap >= threshold * (total_size - overlap)
                    for overlap, total_size in overlaps
                    if overlap
                )
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result.append(
            {
                "doc_id": doc_id,
                "text": deduped_text,
                "n_lines": len(lines),
                "removed_lines": removed,
            }
        )
    return result


@pytest.mark.parametrize(
    ("threshold", "block_lines", "broadcast"), [(0.8, 2_048, True), (0.6, 4, False)]
)
def test_line_dedup_matches_brute_force(
    spark, monkeypatch, threshold, block_lines, broadcast
):
    if not broadcast:
        monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(6)
    sizes = (1, 4, 5, 10, 30, 70, 76, 150, 165, 340)
    lines = [
        apply_random_edits(generate_text(size, size), n, rng.randrange(2 + size // 3))
        for size in sizes
        for n in range(30)
    ]
    lines += [
        " ".join(rng.choices("abcdefgABC", k=rng.randrange(12))) for _ in range(200)
    ]
    lines += [apply_random_edits(generate_text(901, 30_000), 1, 500)]
    rng.shuffle(lines)
    rows = [
        (n * 7 % 101 - 50, "\n".join(lines[n::101])) for n in range(101)
    ] + edge_case_rows()
    result = dedupe_lines(documents(spark, rows), threshold, block_lines)
    assert_same_rows(
        collect_rows(result), reference_line_dedup(rows, Fraction(str(threshold)))
    )


def test_hot_group_avoids_all_pairs_verification_and_removed_lines_still_match(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    chain = "a b c d\nA b c d e\n\nb c d e\na b c"
    rows = [
        (-1, chain),
        *((n, f"{generate_text(1, 40)} visitor{n}") for n in range(1_500)),
    ]
    result = {
        row["doc_id"]: row["text"]
        for row in collect_rows(dedupe_lines(documents(spark, rows), block_lines=200))
    }
    assert {doc_id: text for doc_id, text in result.items() if text} == {
        -1: "a b c d\n\na b c",
        0: rows[1][1],
    }
    assert sum(candidate_counts) < 2 * len(rows)


def test_unmatched_template_lines_are_not_replicated_to_every_block(spark, monkeypatch):
    search_row_counts = []
    original_run = line_dedup._CandidateSearch.run
    monkeypatch.setattr(
        line_dedup._CandidateSearch,
        "run",
        lambda *args: search_row_counts.append(args[1].count()) or original_run(*args),
    )
    template = "posted by on in the forum of members"
    rows = [(n, f"{template} user{n} day{n}") for n in range(1_200)] + [
        (1_200, f"{template} user7")
    ]
    result = dedupe_lines(documents(spark, rows), block_lines=100)
    assert [row.doc_id for row in result.filter("text = ''").collect()] == [1_200]
    assert search_row_counts[1] < 10


def test_shard_emits_candidate_pairs_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(line_filters, "_PAIRS_AT_ONCE", 2_000)
    roles = {"indexed": True, "asking": True, "answering": True}
    postings = make_records(
        line_filters.posting_dtype(1), doc_id=np.arange(300), size=10, **roles
    )
    search = line_dedup._CandidateSearch(
        Fraction(4, 5), shards=1, hot=None, exhaustive=True
    )
    batches = list(search._match(pa.table({"records": [pack(postings)], "width": [1]})))
    pairs = [
        (row["doc_id"], row["earlier_doc_id"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert sorted(pairs) == [
        (later, earlier) for later in range(300) for earlier in range(later)
    ]
    assert max(map(len, batches)) <= 2_000 + 300


def test_empty_input(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []
