import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from shelfstream.operators import groups
from tests.llm.corpus import (
    document_table,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    write_tables,
)
from tests.results import assert_same_rows, collect_rows

BENCHMARK_TEXT = generate_text(500, 40)


def write_input_tables(
    directory: Path, rows: list[tuple], labels: dict[int, int | None]
) -> str:
    label_columns = {
        "quality": pa.array(labels.values(), pa.int32()),
        "toxic": pa.nulls(len(labels), pa.int32()),
    }
    return write_tables(
        directory,
        documents=document_table(rows),
        labels=pa.table(
            {"doc_id": pa.array(labels.keys(), pa.int64()), **label_columns}
        ),
        benchmark=pa.table({"item_id": [1, 2], "text": [BENCHMARK_TEXT, None]}),
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [groups.MAX_BROADCAST_BYTES, -1],
    ids=["few decisions", "many decisions"],
)
def test_pipeline_applies_each_stage_and_resumes_on_rerun(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    clean = [(n, generate_text(n, 60 + n), ["a", "b", None][n % 3]) for n in range(60)]
    # Deliberately corrupted texts.
    corrupted = [
        (n, generate_text(n, n - 40).replace(" ", "### "), "a") for n in range(100, 160)
    ]
    duplicates = [
        (200, clean[59][1], "b"),
        (201, apply_random_edits(clean[59][1], 1, 1), "a"),
    ]
    contaminated = [(300, f"{generate_text(300, 80)} {BENCHMARK_TEXT}", "b")]
    labels = (
        {row[0]: 1 for row in clean[:50]}
        | {row[0]: 0 for row in corrupted[:50]}
        | {9_000: None}
    )
    input_dir = write_input_tables(
        tmp_path,
        clean + corrupted + duplicates + contaminated + edge_case_rows(),
        labels,
    )
    output_dir = tmp_path / "out"
    token_rows = collect_rows(corpus_pipeline.run(spark, input_dir, str(output_dir)))

    tables = [
        pq.read_table(output_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == document_table([]).column_names for table in tables
    )
    filtered, deduped, decontaminated, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in tables
    )
    assert {n for n in filtered if n in range(9_000)} == {*range(60), 200, 201, 300}
    assert (
        filtered.keys() - deduped.keys() == {200, 201}
        and deduped[9_050] == deduped[9_051] == 1
    )
    assert deduped - decontaminated == {300: 1}
    assert (
        mixed.keys() <= decontaminated.keys()
        and mixed != decontaminated
        and all(mixed[n] <= 2 * decontaminated[n] for n in mixed)
    )
    assert Counter(row["doc_id"] for row in token_rows) == mixed and list(
        (output_dir / "tokens").glob("*.s8b")
    )
    assert (
        collect_rows(corpus_pipeline.run(spark, input_dir, str(output_dir)))
        == token_rows
    )

    # Simulate a failure after writing the token files but before writing the final stage's table.
    shutil.copytree(output_dir / "tokens", tmp_path / "interrupted" / "tokens")
    shutil.copytree(
        output_dir / "stages",
        tmp_path / "interrupted" / "stages",
        ignore=shutil.ignore_patterns("tokens"),
    )
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, input_dir, f"{tmp_path}/interrupted")),
        token_rows,
    )


def test_pipeline_resumes_after_failure_in_each_stage(spark, tmp_path, monkeypatch):
    attempts = Counter()
    original_write = corpus_pipeline.write_once
    output_dir = tmp_path / "out"

    def fail_first_attempt(df: DataFrame, table_path: str) -> None:
        attempts[Path(table_path).name] += 1
        should_succeed = F.lit(attempts[Path(table_path).name] > 1) | (
            F.col("doc_id") != 7
        )
        original_write(
            df.filter(F.assert_true(should_succeed, "a task fails").isNull()),
            table_path,
        )

    monkeypatch.setattr(corpus_pipeline, "write_once", fail_first_attempt)
    rows = [
        *((n, generate_text(n, 60), "a") for n in range(20)),
        (20, generate_text(3, 60), "a"),
        (21, f"{generate_text(21, 60)} {BENCHMARK_TEXT}", "a"),
    ]
    input_dir = write_input_tables(tmp_path, rows, {})
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    for name in stage_names:
        with pytest.raises(Exception, match="a task fails"):
            corpus_pipeline.run(spark, input_dir, str(output_dir))
        assert not (output_dir / "stages" / name).exists()
    doc_counts = Counter(
        row["doc_id"]
        for row in collect_rows(corpus_pipeline.run(spark, input_dir, str(output_dir)))
    )
    assert attempts == dict.fromkeys(stage_names, 2)
    assert doc_counts.keys() == set(range(20)) and Counter(doc_counts.values()) == {
        1: 10,
        2: 10,
    }


def test_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], {}))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.collect() == []
    )
