"""Tests for the LLM queries on realistic datasets."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import queries
from shelfstream.llm.tables import load
from shelfstream.llm.toxicity import score_toxicity
from tests.llm.corpus import run_reference_sql, write_tables
from tests.results import assert_same_rows, collect_rows

QUERIES_WITH_REFERENCE_SQL = [
    queries.repetition_verdicts,
    queries.perplexity_scores,
    queries.similar_documents,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.infilling_examples,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, small_dir, query):
    rows = collect_rows(query(spark, small_dir))
    expected = {row["doc_id"]: row for row in run_reference_sql(query, small_dir)}
    assert sorted(row["doc_id"] for row in rows) == sorted(expected)
    for row in rows:
        for name, value in expected[row["doc_id"]].items():
            assert row[name] == (
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            )


def test_top_collocations_match_reference_sql(spark, small_dir):
    expected = run_reference_sql(queries.top_collocations, small_dir)
    assert expected
    assert_same_rows(collect_rows(queries.top_collocations(spark, small_dir)), expected)


def recall_by_label(predictions_df: DataFrame, label_col: str) -> dict[int, float]:
    return dict(
        predictions_df.groupBy(label_col)
        .agg(F.avg((F.col("predicted") == F.col(label_col)).cast("int")))
        .collect()
    )


def test_quality_recall_on_held_out_labels(spark, large_dir):
    predictions_df = (
        queries.quality_scores(spark, large_dir)
        .filter("held_out")
        .join(load(spark, large_dir, "labels"), "doc_id")
    )
    assert min(recall_by_label(predictions_df, "quality").values()) > 0.97


def test_toxicity_recall_on_held_out_labels(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    predictions_df = scores_df.filter("held_out").join(
        load(spark, large_dir, "labels"), "doc_id"
    )
    overall_recall = recall_by_label(predictions_df, "toxic")
    assert overall_recall[0] > 0.97 and overall_recall[1] > 0.9
    # Some low-quality documents are labelled toxic but no longer contain an insult. Well-formed ones get a stricter threshold.
    assert (
        min(recall_by_label(predictions_df.filter("quality = 1"), "toxic").values())
        > 0.97
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores],
    ids=lambda query: query.__name__,
)
def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path, query):
    labels, docs = (
        pq.read_table(f"{small_dir}/{name}.parquet") for name in ("labels", "documents")
    )
    rows = labels.to_pylist()
    for row in (
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ):
        row.update(quality=int(not row["quality"]), toxic=int(not row["toxic"]))
    flipped_dir = write_tables(
        tmp_path, documents=docs, labels=pa.Table.from_pylist(rows, labels.schema)
    )
    before, after = (
        dict(query(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (small_dir, flipped_dir)
    )
    assert rows != labels.to_pylist() and after == pytest.approx(before, abs=1e-12)


def test_flags_benchmark_contamination_with_few_false_positives(spark, small_dir):
    benchmark_texts = [
        row.text for row in load(spark, small_dir, "benchmark").collect()
    ]
    docs = load(spark, small_dir, "documents").collect()
    expected_ids = {
        row.doc_id
        for row in docs
        if any(text in (row.text or "") for text in benchmark_texts)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, small_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )


def test_text_decoding_operators_handle_invalid_utf8(spark, small_dir):
    # Deliberately corrupted text.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(x'ff20c3') || ' you idiot ' || string(x'e280') AS text"
    )
    assert score_toxicity(docs_df).first().predicted == 1
    assert queries.find_benchmark_leaks(docs_df, small_dir).collect() == []
    assert queries.tokenize_and_summarize(docs_df).first().n_tokens > 3


def test_source_mix_is_within_tolerance_of_targets(spark, small_dir):
    mixed_df = queries.source_mix(spark, small_dir).join(
        load(spark, small_dir, "documents"), "doc_id"
    )
    source_totals = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert all(
        row.taken == pytest.approx(row.target, rel=0.01) for row in source_totals
    )
