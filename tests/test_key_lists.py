"""Tests for filtering wide rows with per-split key lists when there are too many keys for a Bloom filter."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfstream.operators import key_filters
from shelfstream.operators.changes import (
    changed_documents_filter,
    digest,
    diff_snapshots,
)
from shelfstream.operators.key_filters import KeyFilter, build_key_filter
from shelfstream.plans.registry import discover_queries
from shelfstream.sources import key_lists
from shelfstream.sources.readers import load_tables
from tests.builders import add_file, document
from tests.results import assert_matches_reference_sql, collect_rows


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    monkeypatch.setattr(key_filters, "FILTER_WORDS", 1)
    monkeypatch.setattr(key_filters, "KEYS_PER_WORD", 0)
    monkeypatch.setattr(key_lists, "STRETCH_BITS", 6)
    monkeypatch.setattr(key_lists, "KEYS_PER_SHARD", 40)


def collect_row_ids(df: DataFrame) -> list[int]:
    assert df.columns == ["key", "row", "stretch"]
    return sorted(row["row"] for row in df.collect())


def test_key_lists_filter_exactly_when_bloom_filter_is_saturated(
    spark, tmp_path, capsys
):
    table_dir = Path(tmp_path, "two words")
    keys = [None, *[3] * 400, *range(799)]
    table = pa.table(
        {
            "key": pa.array(keys, pa.int32()),
            "row": range(len(keys)),
            "stretch": ["x"] * len(keys),
        }
    )
    table_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            table.slice(400 * file_index, 400),
            table_dir / f"{file_index}.parquet",
            row_group_size=50,
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    df = session.read.parquet(str(table_dir))
    keys_df = session.range(0, 1_500, 3).selectExpr("nullif(id, 0) AS key")
    expected_ids = [
        n for n, key in enumerate(keys) if key is None or key in range(3, 1_500, 3)
    ]
    exact_filter = build_key_filter(keys_df, ["key"], df)
    assert KeyFilter(keys_df, ["key"]).passing(df).count() == len(keys)
    assert collect_row_ids(exact_filter.passing(df)) == expected_ids
    assert collect_row_ids(exact_filter.failing(df)) == sorted(
        set(range(len(keys))) - set(expected_ids)
    )
    exact_filter.passing(df).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_falls_back_to_bloom_filter_if_any_table_is_not_a_plain_parquet_scan(
    spark, tmp_path
):
    parquet_df, json_df = (
        spark.read.load(str(tmp_path), file_format, "id LONG")
        for file_format in ("parquet", "json")
    )
    assert (
        key_lists.scan_split_id(
            parquet_df.filter("id > 1").selectExpr("id + 1 AS next")
        )
        is not None
    )
    for other_df in (
        json_df,
        spark.range(3),
        parquet_df.union(parquet_df),
        parquet_df.dropDuplicates(),
        parquet_df.repartition(2),
    ):
        assert isinstance(
            build_key_filter(spark.range(9), ["id"], parquet_df, other_df), KeyFilter
        )


def test_snapshot_diff_compares_only_changed_bodies_with_many_changes(spark, tmp_path):
    add_file(
        tmp_path, "stored_documents", [document(str(n), {"n": n}) for n in range(2_000)]
    )
    add_file(
        tmp_path,
        "later_documents",
        [document(str(n), {"n": n + (n % 8 == 1)}) for n in range(2_000, 0, -1)],
    )
    old_df, new_df = load_tables(
        spark, str(tmp_path), "stored_documents", "later_documents"
    )
    change_filter = changed_documents_filter(
        *[df.withColumn("body", digest("body")) for df in (old_df, new_df)],
        old_df,
        new_df,
    )
    assert change_filter.passing(new_df).count() == 251
    assert sorted(
        int(row.doc_id) for row in diff_snapshots(old_df, new_df).collect()
    ) == [0, *range(1, 2_000, 8), 2_000]


@pytest.mark.parametrize(
    "name", ["cdc_diff_versions", "cdc_replica_audit", "compact_topic_archive"]
)
def test_queries_using_key_lists_match_reference_sql(spark, odd_dir, name):
    query = discover_queries()[name]
    assert_matches_reference_sql(collect_rows(query(spark, odd_dir)), query, odd_dir)
