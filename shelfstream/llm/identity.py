"""Deduplicate on `doc_id` so that cross-document operators can use it as a unique key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.key_filters import prefiltered_anti_join, prefiltered_join


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each `doc_id`. All rows with a null id are kept.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    id_counts = (
        docs.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"))
    )
    duplicate_ids = id_counts.filter(F.col("n_rows") > 1).select("doc_id")
    if not duplicate_ids.count():
        return docs
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    deduplicated = (
        prefiltered_join(keyed_docs, duplicate_ids, ["doc_id"])
        .groupBy("doc_id")
        .agg(max_row)
    )
    return (
        prefiltered_anti_join(keyed_docs, duplicate_ids)
        .unionByName(deduplicated)
        .select("row.*")
    )
