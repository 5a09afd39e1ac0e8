import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from shelfstream.llm import cube
from shelfstream.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import documents, edge_case_rows, count_row_tuples, words_of
from tests.results import collect_rows


def test_landing_phase_preserves_inclusion_probabilities_within_balance_tolerance():
    rng = np.random.default_rng(0)
    inclusion_probs = np.full(12, 0.3)
    balancing_vars = np.column_stack([np.geomspace(50, 400, 12), np.ones(12)])
    samples = np.array(
        [
            cube.run_landing_phase(
                inclusion_probs, balancing_vars, np.array([10, 1]), rng
            )
            for _ in range(400)
        ]
    )
    assert np.abs(samples.mean(axis=0) - inclusion_probs).max() < 0.07
    assert (np.abs((samples - inclusion_probs) @ balancing_vars) <= [10, 1]).all()


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = np.append(rng.random(28), [0, 1])
    balancing_vars = np.column_stack(
        [rng.choice([0, 5, 5, 80, 3_000], 30), np.ones(30), rng.random(30)]
    )
    results = np.array(
        [
            cube.run_flight_phase(inclusion_probs, balancing_vars, 0, rng)
            for _ in range(1_500)
        ]
    )
    assert max(len(cube.find_undecided(result)) for result in results) <= 3
    assert np.allclose(results @ balancing_vars, inclusion_probs @ balancing_vars)
    assert np.abs(results.mean(axis=0) - inclusion_probs).max() < 0.05


def test_landing_phase_prioritizes_first_constraint():
    rng = np.random.default_rng(0)
    balancing_vars = np.array([[90.0, 1], [30, 1], [30, 1], [30, 1]])
    samples = {
        tuple(cube.run_landing_phase(np.full(4, 0.5), balancing_vars, np.zeros(2), rng))
        for _ in range(40)
    }
    assert samples == {(1, 0, 0, 0), (0, 1, 1, 1)}


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 1_000, "b": 300, "é": 0, None: 690}
    units = measure_documents(
        documents(
            spark, [(size, "w " * size, source) for source, size in sizes.items()]
        )
    )
    weights = assign_cyclic_weights(units, [3, 1, 2])
    assert dict(weights.collect()) == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    targets = dict(
        compute_source_targets(units, weights, 1.5, 2)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"B": 20, "a": 1_190, "b": 600, "é": 0, None: 1_190}
    )
    b_only_targets = dict(
        compute_source_targets(units, weights.filter("source = 'b'"), 1.5, 2)
        .select("source", "target")
        .collect()
    )
    assert b_only_targets == {"B": 0, "a": 0, "b": 600, "é": 0, None: 0}


def test_word_and_document_counts_stay_balanced_across_block_levels(spark):
    rng = random.Random(5)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice(["hot"] * 4 + ["x", "y"]))
        for n in range(2_400)
    ]
    units = measure_documents(documents(spark, rows))
    weights = spark.createDataFrame(
        [("hot", 2.0), ("x", 1.0), ("y", 1.5)], "source STRING, weight DOUBLE"
    )
    plan = {
        row["doc_id"]: row
        for row in collect_rows(plan_mix(units, weights, 0.9, 2, block_units=100))
    }
    assert len(plan) == len(rows)
    for source in ("hot", "x", "y"):
        source_rows = [
            plan[doc_id] for doc_id, _, doc_source in rows if doc_source == source
        ]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.002
        )
        assert sum(row["copies"] for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=2
        )
        assert {row["copies"] for row in source_rows} == {int(rate), int(rate) + 1}
    repartitioned_plan = plan_mix(
        units.repartition(5), weights, 0.9, 2, block_units=100
    )
    assert {row["doc_id"]: row for row in collect_rows(repartitioned_plan)} == plan


def test_edge_case_rows_are_planned_and_upsampled_with_all_columns(spark):
    docs = documents(spark, edge_case_rows())
    units = measure_documents(docs)
    plan = plan_mix(units, assign_cyclic_weights(units, [1]), budget=5, max_epochs=2)
    sizes = [
        (doc_id, len(words_of(text)), count)
        for (doc_id, text), count in Counter(edge_case_rows()).items()
    ]
    assert count_row_tuples(plan, "doc_id", "size", "taken") == Counter(
        (n, size, 2 * size * count) for n, size, count in sizes
    )
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns and count_row_tuples(
        mixed, "doc_id", "text"
    ) == Counter(edge_case_rows() * 2)


def reference_targets(sizes: Counter) -> dict[str | None, Fraction]:
    """Allocate 1.5x the total word count using cyclic weights 3, 1, 2, capping each source at two epochs."""
    weights, capped = (
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([3, 1, 2]),
            )
        ),
        {},
    )
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: Fraction(2 * sizes[source])
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped, weights = capped | newly_capped, {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_plan_matches_brute_force_targets_and_rounds_sampling_rates(spark):
    rng = random.Random(4)
    sources = {"web": 40, "Books": 9, "é": 3, "😀": 12, "\uffee": 6, "": 1, None: 20}
    rows = [
        (n, "w " * rng.randrange(200), *rng.choices(list(sources), sources.values()))
        for n in range(900)
    ]
    rows = [*rows, (900, None, "wordless")]
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    units = measure_documents(documents(spark, rows))
    targets = reference_targets(sizes)
    plan = {
        row["doc_id"]: row
        for row in collect_rows(
            plan_mix(units, assign_cyclic_weights(units, (3, 1, 2)), 1.5, 2)
        )
    }
    for doc_id, text, source in rows:
        row, size, rate = (
            plan.pop(doc_id),
            len(words_of(text)),
            targets[source] / max(sizes[source], 1),
        )
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["target"] == pytest.approx(float(targets[source]))
        assert row["taken"] in (size * math.floor(rate), size * math.ceil(rate))
        sampled_words[source] += row["taken"]
    assert not plan and all(
        abs(sampled_words[source] - target) <= 100 for source, target in targets.items()
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    units = measure_documents(docs)
    assert (
        apply_mix(docs, plan_mix(units, assign_cyclic_weights(units, [1]))).collect()
        == []
    )
