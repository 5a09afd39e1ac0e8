"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, source mixing and tokenization.

Each stage reads the previous stage's output and is checkpointed to Parquet before the next one starts. Run it with
`spark-submit corpus_pipeline.py DATA_DIR OUTPUT`. Rerunning with the same output folder skips completed stages.

Every stage reads texts without truncation, keeps or drops entire documents, and returns no rows for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfstream.llm import queries
from shelfstream.llm.decontamination import drop_contaminated
from shelfstream.llm.mixing import apply_mix
from shelfstream.llm.ngram_join import drop_near_duplicates
from shelfstream.llm.quality import filter_by_quality
from shelfstream.session import build_session
from shelfstream.sources.folders import Folder
from shelfstream.sources.readers import table_path
from shelfstream.sources.scratch import resolve_output_folder
from shelfstream.sources.writers import write_once


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule ensemble. Only the text is evaluated, with null treated as empty."""
    return filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Rows that share an id are reduced to one. Rows with no id or no words are never clustered and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Only the text is evaluated, with null treated as empty."""
    return drop_contaminated(docs, queries.find_benchmark_leaks(docs, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Null counts as a source, and identical rows are sampled alike."""
    return apply_mix(docs, queries.plan_source_mix(docs))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return their locations. Null text counts as empty."""
    return queries.tokenize_and_summarize(docs, output)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in a data folder and return the final stage's output.

    Extra columns are passed through regardless of name, and empty input returns no rows. Token files are written
    to `tokens` in the output folder, which defaults to a scratch folder.
    """
    output = resolve_output_folder(spark, output)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage_path = f"{output}/stages/{name}"
        if not Folder(spark, stage_path).exists():
            stage_fn = partial(stage, output=output) if stage is tokenize else stage
            write_once(stage_fn(spark, docs, sf_dir), stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables and the token files"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output)
