"""Test atomic writes and keyed tables."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfstream.sources import keyed_tables, writers
from shelfstream.sources.endpoints import Endpoint
from shelfstream.sources.indexed_tables import IndexedTable
from shelfstream.sources.keyed_tables import KeyedTable
from shelfstream.sources.readers import read_output
from shelfstream.sources.scratch import new_scratch_folder, get_checkpoint_root


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def count_scanned_rows(plan) -> int:
    """Return the number of rows read by the Parquet scans in an executed plan."""
    name, children = plan.nodeName(), plan.children()
    if name.startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return count_scanned_rows(
            plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
        )
    return sum(
        count_scanned_rows(children.apply(index)) for index in range(children.size())
    )


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).filter(F.assert_true(F.col("id") < 99).isNull())


def test_append_batch_is_idempotent_and_atomic(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    with pytest.raises((PySparkException, Py4JJavaError)):
        writers.append_batch(make_failing_df(spark), table_path, "first")
    assert ids(read_output(spark, table_path, "id BIGINT")) == []
    for batch_name in ("first", "first", "second"):
        writers.append_batch(spark.range(2), table_path, batch_name)
    assert ids(read_output(spark, table_path, "id BIGINT")) == [0, 0, 1, 1]


def test_failed_replace_keeps_previous_version_current(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    writers.replace_table(spark.range(3), table_path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        writers.replace_table(make_failing_df(spark), table_path)
    assert ids(spark.read.parquet(writers.current_version_path(spark, table_path))) == [
        0,
        1,
        2,
    ]
    assert ids(writers.replace_table(spark.range(1), table_path)) == [0]


def test_run_number_is_reused_after_failure(spark, tmp_path):
    with pytest.raises(InterruptedError), writers.numbered_run(spark, str(tmp_path)):
        raise InterruptedError
    for expected in (1, 2):
        with writers.numbered_run(spark, str(tmp_path)) as run_number:
            assert run_number == expected


@pytest.mark.parametrize("bucket_bytes", [500, keyed_tables.BUCKET_BYTES])
def test_keyed_table_handles_compaction_deletes_and_null_keys(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(keyed_tables, "MERGE_WIDTH", 2)
    monkeypatch.setattr(keyed_tables, "BUCKET_BYTES", bucket_bytes)
    table = KeyedTable(spark, str(tmp_path), "name STRING, value INT", ["name"])
    table.start_from(
        spark.createDataFrame([("a", 0), ("b", 0), (None, 0)], table.schema)
    )
    batches = [
        [("a", 1, False), (None, 1, False)],
        [("b", None, True), ("a", 2, False)],
        [("b", 3, False), ("a", 3, True)],
    ]
    for version, rows in enumerate(batches, 1):
        table.upsert(
            spark.createDataFrame(rows, f"{table.schema}, is_deleted BOOLEAN"), version
        )
    assert dict(table.read().collect()) == {"b": 3, None: 1}
    assert dict(table.read(before=3).collect()) == {"a": 2, None: 1}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 0, None: 1}
    assert (
        dict(table.read(before=1).collect()) == {"a": 0, "b": 0, None: 0}
        and table.read(before=0).isEmpty()
    )
    assert dict(
        table.read(
            among=spark.createDataFrame([(None,), ("a",)], "name STRING")
        ).collect()
    ) == {None: 1}


def test_lookup_scan_grows_sublinearly_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_tables, "BUCKET_BYTES", 10_000)
    lookup_keys_df = spark.createDataFrame(
        [("7",), ("unknown",), ("recent",)], "key STRING"
    )
    rows_read = []
    for size in (20_000, 200_000):
        table = IndexedTable(spark, Endpoint(f"{tmp_path}/{size}"), "key STRING")
        table.append(spark.range(size).select(F.col("id").cast("string").alias("key")))
        table.values(lookup_keys_df)
        table.append(lookup_keys_df.filter("key = 'recent'"))
        matched_df = table.values(lookup_keys_df)
        assert sorted(row.key for row in matched_df.collect()) == ["7", "recent"]
        rows_read.append(
            count_scanned_rows(matched_df._jdf.queryExecution().executedPlan())
        )
    assert 0 < rows_read[1] < 2 * rows_read[0] < 20_000


def test_small_upserts_are_compacted_without_rewriting_base_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MERGE_WIDTH", 3)
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.start_from(spark.range(100_000))
    for version in range(1, 8):
        table.upsert(
            spark.range(version, version + 1, 1, 1).withColumn(
                "is_deleted", F.lit(True)
            ),
            version,
        )
    folders = {
        path.split(f"{tmp_path}/")[1].split("/")[1]
        for path in table.read().inputFiles()
    }
    assert (
        "version=0" in folders
        and len(folders) <= 4
        and table.read().count() == 100_000 - 7
    )


def test_scratch_folder_is_under_checkpoint_root(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert new_scratch_folder(spark).startswith(
        configured_dir or get_checkpoint_root(spark)
    )
