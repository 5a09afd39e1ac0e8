"""Labelled examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.runtime import select_texts


def fold(num_folds: int) -> Column:
    """Return a fold index in [0, `num_folds`) for holdout splits, determined only by `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` ids by hash and return their `doc_id`, `text` and `label` (0 or 1).

    Label rows with a null label or id are dropped. If an id has multiple labels or texts, the maximum of each
    is used.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
        )
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # Prefilter so that only rows likely to have the lowest keys reach the single task that ranks them.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        sample_key <= (2 * max_examples + 100) / max(valid_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    examples = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
