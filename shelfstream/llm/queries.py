"""Queries that run each operator with its production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.collocations import get_top_collocations, find_collocations
from shelfstream.llm.decontamination import (
    find_leaks,
    build_leak_report,
    split_question_and_answer,
)
from shelfstream.llm.infilling import fill_in_middle, with_parts
from shelfstream.llm.labelled import fold
from shelfstream.llm.line_dedup import dedupe_lines
from shelfstream.llm.mixing import assign_cyclic_weights, measure_documents, plan_mix
from shelfstream.llm.ngram_join import find_near_duplicate_groups
from shelfstream.llm.perplexity import score_perplexity
from shelfstream.llm.pitman_yor import train_language_model
from shelfstream.llm.quality import (
    RuleEnsemble,
    score_quality,
    train_quality_classifier,
)
from shelfstream.llm.repetition import check_repetition
from shelfstream.llm.substring_dedup import remove_repeated_passages
from shelfstream.llm.tables import load
from shelfstream.llm.token_files import read_token_files, write_token_files
from shelfstream.llm.tokenizing import tokenizer_path
from shelfstream.llm.toxicity import score_toxicity, train_toxicity_model
from shelfstream.sources.folders import Folder
from shelfstream.sources.scratch import resolve_output_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Number of folds, and the index of the fold held out from training.
LABEL_FOLDS, HELD_OUT_LABELS = 5, 0
TEXT_FOLDS, HELD_OUT_TEXTS = 7, 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").filter(fold(LABEL_FOLDS) != HELD_OUT_LABELS)


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    return train_quality_classifier(
        docs, load_training_labels(docs.sparkSession, data_dir)
    )


def find_benchmark_leaks(docs: DataFrame, data_dir: str) -> DataFrame:
    return find_leaks(
        docs, split_question_and_answer(load(docs.sparkSession, data_dir, "benchmark"))
    )


def plan_source_mix(docs: DataFrame) -> DataFrame:
    doc_sizes = measure_documents(docs)
    return plan_mix(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_EPOCHS,
    )


def tokenize_and_summarize(
    docs: DataFrame, output: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files and return a per-document summary with a checksum of the token ids.

    The output folder is committed atomically, so one left by an earlier run is complete and is reused as is.
    """
    tokens_dir = f"{resolve_output_folder(docs.sparkSession, output)}/tokens"
    if not Folder(docs.sparkSession, tokens_dir).exists():
        write_token_files(
            docs, tokens_dir, tokenizer_file or tokenizer_path(TOKENIZER), END_ID
        )
    return (
        read_token_files(docs.sparkSession, tokens_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _with_held_out(scores: DataFrame, num_folds: int, held_out_fold: int) -> DataFrame:
    return scores.select(
        "doc_id",
        (fold(num_folds) == held_out_fold).alias("held_out"),
        *scores.columns[1:],
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as Simple-8b token files and return each document's location in them."""
    return tokenize_and_summarize(
        load(spark, data_dir, "documents"), output, tokenizer_file
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on four of the five label folds."""
    docs = load(spark, data_dir, "documents")
    return _with_held_out(
        score_quality(docs, train_quality_model(docs, data_dir)),
        LABEL_FOLDS,
        HELD_OUT_LABELS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document to match the target source weights."""
    return plan_source_mix(load(spark, data_dir, "documents")).drop("row_key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return dedupe_lines(load(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingle sets have a similarity of at least 0.9."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), width=3, threshold=0.9, count_links=False
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using the abuse grammar and insults learned from four of the five label folds."""
    docs = load(spark, data_dir, "documents")
    model = train_toxicity_model(docs, load_training_labels(spark, data_dir))
    return _with_held_out(score_toxicity(docs, model), LABEL_FOLDS, HELD_OUT_LABELS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = load(spark, data_dir, "documents")
    return build_leak_report(docs, find_benchmark_leaks(docs, data_dir))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filter."""
    return check_repetition(load(spark, data_dir, "documents"))


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity with a language model trained on six of the seven corpus folds."""
    docs = load(spark, data_dir, "documents")
    model = train_language_model(docs.filter(fold(TEXT_FOLDS) != HELD_OUT_TEXTS))
    return _with_held_out(score_perplexity(docs, model), TEXT_FOLDS, HELD_OUT_TEXTS)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word span that occurs in an earlier document and return a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    deduped_df = remove_repeated_passages(
        load(spark, data_dir, "documents"), min_words=50
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the total word count.
    """
    collocations = find_collocations(
        load(spark, data_dir, "documents"), min_count=100, max_words=5
    )
    column_aliases = {
        "occurrences": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    top_df = get_top_collocations(collocations, per_language=2_000).withColumnsRenamed(
        column_aliases
    )
    return top_df.select("lang", "rank", "phrase", *column_aliases.values(), "score")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of the documents and return digests of the transformed and restored text."""
    return with_parts(fill_in_middle(load(spark, data_dir, "documents"))).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
