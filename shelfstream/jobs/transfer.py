"""Export a document store as JSON Lines and restore it from an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.documents import (
    DOCUMENT_KEY,
    export_documents,
    parse_documents,
)
from shelfstream.operators.groups import filter_new_keys
from shelfstream.session import configure
from shelfstream.sources.collections import with_collection_folder
from shelfstream.sources.folders import Folder
from shelfstream.sources.readers import empty_dataframe, read_output
from shelfstream.sources.schemas import DOCUMENT_SCHEMA
from shelfstream.sources.scratch import cached
from shelfstream.sources.writers import append_batch, replace_table, write_version

# `restored_from` identifies the export that a document was imported from.
RESTORED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, restored_from STRING"


def build_export_lines(documents: DataFrame) -> DataFrame:
    """Add `json_line` and `id_added`, retaining `body` only for documents that cannot be exported."""
    return export_documents(documents).withColumn(
        "body", F.when(F.col("id_added").isNull(), F.col("body"))
    )


def write_export(exported: DataFrame, output: str) -> str:
    """Replace the export under `output/lines` by the rows of `export_lines`, and return the folder that holds it.

    Each collection has a folder `ns=<URL-encoded name>`. Bodies that are no JSON object go to
    `output/set_aside`.
    """
    has_json_line = F.col("json_line").isNotNull()
    write_version(
        exported.filter(~has_json_line).drop("json_line", "id_added"),
        f"{output}/set_aside",
    )
    lines = exported.filter(has_json_line).select(
        F.url_encode("ns").alias("ns"), "json_line"
    )
    return write_version(lines, f"{output}/lines", ["ns"], file_format="text")


def export_store(documents: DataFrame, output: str) -> str:
    """Export a store's documents. See `write_export` for the output layout."""
    with cached(build_export_lines(documents)) as exported:
        return write_export(exported, output)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's lines with their `ns`. Lines are read as raw text so that no fields are lost."""
    folder = Folder(spark, path)
    schema = "value STRING, ns STRING"
    is_empty = folder.exists() and not folder.partitions("ns")
    lines = (
        empty_dataframe(spark, schema)
        if is_empty
        else configure(spark).read.schema(schema).text(path)
    )
    return lines.select(
        F.url_decode(F.coalesce("ns", F.lit(""))).alias("ns"),
        F.col("value").alias("json_line"),
    )


def read_restored_store(spark: SparkSession, output: str) -> DataFrame:
    """Read the document store written by `import_store`."""
    return read_output(spark, f"{output}/documents", RESTORED_DOCUMENT_SCHEMA)


def import_store(export_dir: str, live_store: DataFrame, output: str) -> DataFrame:
    """Insert exported documents that are missing from the store, and return the outcome for each ID.

    The store at `output/documents` is initialized from `live_store`. An ID conflicts if it already belongs to a
    document from another source; `output/outcomes` is partitioned into conflicting and restored IDs. Lines without a
    parseable ID go to `output/quarantine`. The import is idempotent: rerunning it with the same export inserts
    nothing and returns the same outcomes.
    """
    spark = live_store.sparkSession
    store_dir = f"{output}/documents"
    append_batch(
        with_collection_folder(live_store), store_dir, "initial", folder_by="collection"
    )
    parsed = parse_documents(
        read_export(spark, export_dir).withColumn(
            "message_data", F.col("json_line").cast("binary")
        )
    )
    with cached(
        parsed.select("ns", F.col("supplied_id").alias("doc_id"), "json_line")
    ) as lines:
        valid_lines = lines.filter(F.col("doc_id").isNotNull())
        docs = valid_lines.groupBy(*DOCUMENT_KEY).agg(
            F.count("*").alias("line_count"), F.min("json_line").alias("body")
        )
        existing = read_restored_store(spark, output)
        restored = filter_new_keys(docs, existing, DOCUMENT_KEY).select(
            *DOCUMENT_KEY,
            "body",
            F.current_timestamp().alias("inserted_at"),
            F.lit(export_dir).alias("restored_from"),
        )
        append_batch(
            with_collection_folder(restored), store_dir, folder_by="collection"
        )
        other_docs = existing.filter(~F.col("restored_from").eqNullSafe(export_dir))
        joined = docs.join(
            other_docs.select(*DOCUMENT_KEY, F.lit("conflict").alias("outcome")),
            DOCUMENT_KEY,
            "left",
        )
        write_version(
            lines.filter(F.col("doc_id").isNull()).drop("doc_id"),
            f"{output}/quarantine",
        )
        outcomes = joined.fillna({"outcome": "restored"}).drop("body")
        return replace_table(outcomes, f"{output}/outcomes", ["outcome"])
