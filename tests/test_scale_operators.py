"""Test that skew-handling operators match brute-force results and distribute hot keys across partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql import functions as F

from shelfstream.operators import groups, key_filters, ordered, similarity
from shelfstream.operators.components import connected_components
from shelfstream.operators.similarity import (
    SHORT_TEXT_LENGTH,
    find_candidate_pairs,
    find_similar_texts,
)
from tests.results import collect_rows


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["brand"], []])
def test_running_aggregates_match_brute_force(spark, keys):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            position,
            rng.choice([None, rng.randrange(99)]),
        )
        for position in range(600)
    ]
    result_df = ordered.with_running_aggregates(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "brand STRING, place INT, value INT"
        ),
        keys,
        ["place"],
        total=ordered.sum_before("value"),
        rest=ordered.sum_after("value"),
        high=ordered.max_before("value"),
        low=ordered.min_before("value"),
        low_ahead=ordered.min_after("value"),
    )
    actual = collect_rows(result_df)
    assert len(actual) == len(rows)
    for row in actual:
        group_rows = [
            (n, value)
            for brand, n, value in rows
            if value is not None and (not keys or brand == row["brand"])
        ]
        preceding = [value for n, value in group_rows if n < row["place"]]
        following = [value for n, value in group_rows if n > row["place"]]
        assert (row["total"], row["rest"]) == (sum(preceding), sum(following))
        assert (row["high"], row["low"]) == (
            max(preceding, default=None),
            min(preceding, default=None),
        )
        assert row["low_ahead"] == min(following, default=None)


def test_running_aggregates_distribute_single_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("brand", F.lit("hot"))
    assert (
        largest_task_share(
            ordered.with_running_aggregates(
                df, ["brand"], ["id"], total=ordered.sum_before("id")
            )
        )
        < 0.2
    )


def test_salted_join_distributes_hot_key_and_keeps_unmatched_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(20_000).withColumn(
        "brand", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = session.range(100).select(
        F.col("id").alias("brand"), (F.col("id") + 1).alias("value")
    )
    joined_df = groups.salted_join(
        skewed_df, lookup_df, ["brand"], spread_by="id", how="left"
    )
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "brand", "left").collect()
    )
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_seen_keys_are_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_keys_df = groups.filter_new_keys(
        session.range(90, 110), session.range(100), ["id"], rising="id"
    )
    new_keys_df.explain()
    assert join in capsys.readouterr().out
    assert sorted(row.id for row in new_keys_df.collect()) == list(range(100, 110))


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(5)
    values = {
        size: [rng.randrange(-9_000, 50_000) // 7 * 7 for _ in range(size)]
        for size in (1, 20, 21, 100, 2_000)
    }
    pairs = [(size, value) for size in values for value in [*values[size], None]]
    df = spark.createDataFrame(pairs, "size INT, value BIGINT")
    histogram_df = df.groupBy(F.col("size").alias("group"), "value").agg(
        F.count("*").alias("frequency")
    )
    actual = collect_rows(
        ordered.exact_percentiles(histogram_df, ["group"], p50=50, p95=95)
    )
    assert {row["group"]: (row["p50"], row["p95"]) for row in actual} == {
        size: tuple(
            sorted(group)[ceil(size * percent / 100) - 1] for percent in (50, 95)
        )
        for size, group in values.items()
    }


@pytest.mark.parametrize("broadcast_bytes", [-1, groups.MAX_BROADCAST_BYTES])
def test_connected_components_handles_chains_stars_and_cycles(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    chain = [f"c{n}" for n in random.Random(1).sample(range(120), 120)]
    spokes = [f"s{n}" for n in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        *[("hub", spoke) for spoke in spokes],
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    nodes_by_component = defaultdict(list)
    for row in collect_rows(
        connected_components(spark.createDataFrame(edges, "a STRING, b STRING"))
    ):
        nodes_by_component[row["component"]].append(row["node"])
    expected = [chain, ["hub", *spokes], ["x", "y"], ["alone"]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_find_similar_texts_returns_all_pairs_across_lengths(spark):
    rng, alphabet = random.Random(11), "abcé😀"
    variant_groups = []
    for length in [
        6,
        9,
        15,
        *range(SHORT_TEXT_LENGTH - 2, SHORT_TEXT_LENGTH + 5),
        47,
        90,
    ]:
        variants = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(24):
            text = rng.choice(variants[:5])
            position = rng.choice(
                [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
            )
            variants.append(
                text[:position]
                + rng.choice(["", rng.choice(alphabet)])
                + text[position + rng.randrange(2) :]
            )
        variant_groups.append(sorted(set(variants)))
    pairs = [
        (*pair, edit_distance(*pair))
        for variants in variant_groups
        for pair in combinations(variants, 2)
    ]
    texts_df = spark.createDataFrame(
        [(text,) for variants in variant_groups for text in variants], "text STRING"
    )
    assert sorted(map(tuple, find_similar_texts(texts_df).collect())) == sorted(
        pair for pair in pairs if pair[2] <= 2
    )


def test_candidate_count_is_subquadratic_with_long_shared_prefix(spark):
    def generate_names(count: int) -> list[str]:
        rng = random.Random(count)
        prefix = "the very long and very common opening of a name "
        return [
            prefix + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
            for _ in range(count)
        ]

    small_count, large_count = (
        find_candidate_pairs(
            spark.createDataFrame(zip(generate_names(n)), "text STRING")
        ).count()
        for n in (250, 1_000)
    )
    assert large_count < 6 * small_count + 20_000 and large_count < 100 * 1_000
    names = generate_names(120)
    names += [
        names[0][:-2],
        names[1][:50] + "12" + names[1][50:],
        "T" + names[2][1:-1] + "3",
    ]
    distances = {
        (a, b): edit_distance(a[44:], b[44:]) + (a[0] != b[0])
        for a in names
        for b in names
        if a < b
    }
    actual = find_similar_texts(
        spark.createDataFrame(zip(names), "text STRING")
    ).collect()
    assert {(a, b): distance for a, b, distance in actual} == {
        pair: d for pair, d in distances.items() if d <= 2
    }


def test_large_block_of_short_texts_is_split_into_small_tiles_without_losing_pairs(
    spark, monkeypatch
):
    join_inputs = []
    original_join = similarity._meetings
    monkeypatch.setattr(similarity, "TILE_TEXTS", 16)
    monkeypatch.setattr(similarity, "MEASURE_ONE_IN", 2)
    monkeypatch.setattr(
        similarity,
        "_meetings",
        lambda *dfs: join_inputs.extend(dfs) or original_join(*dfs),
    )
    names = sorted(
        [
            *(f"shop {chr(0x4E00 + n)}" for n in range(160)),
            "shop",
            "tailor",
            "taylor",
            "other",
        ]
    )
    pairs = [(*pair, edit_distance(*pair)) for pair in combinations(names, 2)]
    actual = find_similar_texts(
        spark.createDataFrame(zip(names), "text STRING")
    ).collect()
    assert sorted(map(tuple, actual)) == [pair for pair in pairs if pair[2] <= 2]
    assert (
        max(
            max(Counter(row.signature for row in df.collect()).values())
            for df in join_inputs
        )
        < 40
    )


def test_deduplication_plan_has_one_scan_and_no_shuffle_for_unique_rows(spark, capsys):
    deduplicated_df = key_filters.deduplicate_with_counts(
        spark.range(50).selectExpr("id AS key", "string(id) AS value"), ["key"]
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Range") == 1 and "Exchange" not in plan
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (n, str(n), 1) for n in range(50)
    ]


@pytest.mark.parametrize("words", [1, key_filters.FILTER_WORDS])
def test_duplicate_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filters, "FILTER_WORDS", words)
    df = spark.createDataFrame(
        [(n, f"v{n}") for n in range(200) for _ in range(1 + n % 3)],
        "key INT, value STRING",
    )
    actual = key_filters.deduplicate_with_counts(df, ["key"]).collect()
    assert sorted(map(tuple, actual)) == [(n, f"v{n}", 1 + n % 3) for n in range(200)]
