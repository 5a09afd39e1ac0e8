"""Remove duplicate documents created by retried inserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.documents import DOCUMENT_KEY, find_double_inserts
from shelfstream.sources.collections import replace_collections
from shelfstream.sources.scratch import materialize_as_table


def remove_double_inserts(documents: DataFrame, output: str) -> DataFrame:
    """Write the deduplicated store to `output/documents` and the removed duplicates to `output/removed`.

    Returns one row per input document with the ID of the retained document and the number of copies.
    """
    is_removed = F.col("kept_doc_id") != F.col("doc_id")
    duplicates = materialize_as_table(find_double_inserts(documents))
    to_remove = duplicates.filter(is_removed).drop("copies")
    replace_collections(documents.join(to_remove, DOCUMENT_KEY), f"{output}/removed")
    replace_collections(
        documents.join(to_remove, DOCUMENT_KEY, "left_anti"), f"{output}/documents"
    )
    return (
        documents.join(duplicates, DOCUMENT_KEY, "left")
        .withColumns(
            {
                "kept_doc_id": F.coalesce("kept_doc_id", "doc_id"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
        )
        .select(*DOCUMENT_KEY, "kept_doc_id", is_removed.alias("is_removed"), "copies")
    )
