import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstream.llm import ngram_join
from shelfstream.llm.arrays import mix64, sizes_to_offsets
from shelfstream.llm.ngram_join import drop_near_duplicates, find_near_duplicate_groups
from shelfstream.llm.prefix_tree import PrefixTree, SetFamily
from shelfstream.llm.shingles import shingle_sets, signatures
from shelfstream.operators import groups
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    max_text_by_id,
    edge_case_rows,
    generate_text,
    count_row_tuples,
    words_of,
)

THRESHOLDS = st.sampled_from(
    [Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)


@st.composite
def related_sets(draw) -> list[set[int]]:
    base = set(range(draw(st.sampled_from([1, 4, 9, 15, 31, 70, 140]))))
    changes = draw(
        st.lists(
            st.sets(st.integers(-len(base) // 3, len(base)), max_size=20),
            min_size=2,
            max_size=12,
        )
    )
    return [base ^ change or {0} for change in changes]


def flatten_sets(sets: list[set[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(
        [np.sort(mix64(np.array(list(elements)))) for elements in sets]
    ), sizes_to_offsets(list(map(len, sets)))


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * (
        len(left) + len(right) - len(left & right)
    )


@given(related_sets(), THRESHOLDS)
@settings(deadline=None, max_examples=300)
def test_prefix_tree_join_is_exact_and_similar_pairs_share_a_signature(sets, threshold):
    (elements, offsets), set_ids = flatten_sets(sets), np.arange(len(sets))
    expected = [
        (a, b)
        for a, b in permutations(set_ids.tolist(), 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]
    joined = PrefixTree(SetFamily(elements, offsets), set_ids).join(set_ids, threshold)
    assert (
        sorted(
            (set_id, int(match_id))
            for set_id, match_ids in joined
            for match_id in match_ids
        )
        == expected
    )
    sigs, sig_offsets = signatures(
        elements, offsets, (elements % 40).astype(np.uint8), threshold
    )
    assert all(
        {*sigs[sig_offsets[a] : sig_offsets[a + 1]]}
        & {*sigs[sig_offsets[b] : sig_offsets[b + 1]]}
        for a, b in expected
    )


def test_dissimilar_sets_are_pruned_early_and_shared_prefixes_are_scanned_once(
    monkeypatch,
):
    scan_counts = []
    original_overlaps = SetFamily.overlaps
    monkeypatch.setattr(
        SetFamily,
        "overlaps",
        lambda *args: scan_counts.append(len(args[2])) or original_overlaps(*args),
    )
    indexed_sets = [[*range(0, 2_000, 2), 5_000 + n] for n in range(20)]
    for probe, expected_matches, max_scanned in (
        (indexed_sets[0], 20, 1_020),
        (list(range(1, 2_000, 2)), 0, 150),
    ):
        scan_counts.clear()
        family = SetFamily(
            np.concatenate([*indexed_sets, probe]),
            sizes_to_offsets([*map(len, indexed_sets), len(probe)]),
        )
        joined = PrefixTree(family, np.arange(20)).join(np.array([20]), Fraction(9, 10))
        assert (
            sum(len(match_ids) for _, match_ids in joined) == expected_matches
            and sum(scan_counts) <= max_scanned
        )


def test_common_passage_does_not_create_hot_signature():
    passage = generate_text(1, 80)
    elements, offsets = shingle_sets(
        pa.array([f"{generate_text(n, 150)} {passage}" for n in range(2, 300)]), 5
    )
    levels = np.isin(elements, shingle_sets(pa.array([passage]), 5)[0]) * np.uint8(48)
    assert (
        max(
            Counter(
                signatures(elements, offsets, levels, Fraction(4, 5))[0].tolist()
            ).values()
        )
        < 6
    )


def reference_clusters(rows: list[tuple], width: int, threshold: Fraction) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = words_of(text, lower=True)
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    sets = {
        doc_id: extract_shingles(text) for doc_id, text in max_text_by_id(rows).items()
    }
    components, link_counts = {doc_id: {doc_id} for doc_id in sets}, Counter()
    for a, b in combinations(sets, 2):
        if meets_jaccard_threshold(sets[a], sets[b], threshold):
            link_counts.update([a, b])
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    null_id_rows = [
        (None, len(extract_shingles(text)), None, 0)
        for doc_id, text in rows
        if doc_id is None
    ]
    return Counter(
        [(n, len(sets[n]), min(components[n]), link_counts[n]) for n in sets]
        + null_id_rows
    )


def corpus() -> list[tuple]:
    """Build rows with near-duplicate clusters (one hot), exact duplicates and a transitive chain with dissimilar ends."""
    texts = [
        apply_random_edits(generate_text(size, size), n, n % 4)
        for size in (2, 11, 20, 33, 66, 128)
        for n in range(8)
    ]
    texts += [
        apply_random_edits(generate_text(7, 150), n, 1 + n % 3) for n in range(70)
    ] + [generate_text(7, 150).upper()] * 9
    texts += [
        " ".join(generate_text(8, 400).split()[start : start + 100])
        for start in range(0, 200, 4)
    ]
    texts += [
        "",
        "ONE",
        " two  words ",
        apply_random_edits(generate_text(901, 30_000), 1, 200),
    ]
    random.Random(2).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets", "broadcast"),
    [(3, 0.9, 1_024, True), (5, 0.8, 16, False)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, block_sets, broadcast
):
    if not broadcast:
        monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", -1)
    result = find_near_duplicate_groups(
        documents(spark, corpus()), width, threshold, block_sets
    )
    expected = reference_clusters(corpus(), width, Fraction(str(threshold)))
    assert (
        count_row_tuples(result, "doc_id", "n_shingles", "component_id", "n_links")
        == expected
    )


def test_components_stay_exact_without_link_counts(spark):
    result = find_near_duplicate_groups(
        documents(spark, corpus()), 3, 0.9, block_sets=4, count_links=False
    )
    expected = Counter(
        row[:3] for row in reference_clusters(corpus(), 3, Fraction(9, 10)).elements()
    )
    assert count_row_tuples(result, *result.columns) == expected


def test_near_duplicate_group_is_shuffled_with_little_replication(spark, monkeypatch):
    tile_dfs, original_tiles = [], ngram_join._tiles
    monkeypatch.setattr(
        ngram_join,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    template = generate_text(1, 200)
    near_duplicates = documents(
        spark,
        [(n, apply_random_edits(template, n, 1) + f" own{n}") for n in range(3_000)],
    )
    result = find_near_duplicate_groups(
        near_duplicates, block_sets=128, count_links=False
    )
    assert (
        count_row_tuples(result, "component_id") == {(0,): 3_000}
        and sum(df.count() for df in tile_dfs) < 1.5 * 3_000
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = documents(spark, corpus())
    deduped = drop_near_duplicates(docs)
    expected_ids = [
        (n,)
        for n, _, component_id, _ in reference_clusters(
            corpus(), 5, Fraction(4, 5)
        ).elements()
        if n == component_id
    ]
    assert deduped.columns == docs.columns and count_row_tuples(
        deduped, "doc_id"
    ) == Counter(expected_ids)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
