"""Operators on schemaless documents. Documents retain their raw JSON text, so no fields are lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.document_ids import (
    ID_SCHEMA,
    generate_document_id,
    supplied_id,
    with_root_id,
)
from shelfstream.functions.json_text import count_root_keys, json_fingerprint
from shelfstream.functions.json_values import Json
from shelfstream.operators.fields import parse_object, with_fields
from shelfstream.operators.groups import (
    broadcast_if_small,
    first_by,
    salted_join,
    filter_new_keys,
)
from shelfstream.operators.messages import ARRIVAL_ORDER, message_text
from shelfstream.sources.scratch import materialize

DOCUMENT_KEY = ["ns", "doc_id"]
INSERT_ORDER = ["inserted_at", "doc_id"]


def filter_collection(
    documents: DataFrame, database: str, collection: str
) -> DataFrame:
    """Return the documents that belong to the given collection."""
    return documents.filter(F.col("ns") == f"{database}.{collection}")


def parse_documents(messages: DataFrame) -> DataFrame:
    """Add `is_object` and `supplied_id`, the payload's own id. Only JSON objects can become documents."""
    text = message_text()
    columns = {
        "is_object": F.col("parsed").isNotNull(),
        "supplied_id": supplied_id(Json(F.col("parsed._id")), text),
    }
    return parse_object(messages, text, ID_SCHEMA).withColumns(columns).drop("parsed")


def assign_document_ids(parsed: DataFrame, namespace: str) -> DataFrame:
    """Add `ns` and `doc_id`, generating an id when none was supplied."""
    doc_id = F.coalesce(
        "supplied_id", generate_document_id(namespace, F.col("message_id"))
    )
    return parsed.withColumns({"ns": F.lit(namespace), "doc_id": doc_id})


def reject_duplicate_ids(
    incoming: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated messages into those to insert and those rejected for a duplicate `doc_id`.

    The first message to arrive for each id is accepted, unless the id already exists in the collection.
    Only the ids are aggregated, and the result is joined back on message id, so a hot id causes no skew.
    """
    candidate_ids = incoming.select("doc_id", *ARRIVAL_ORDER)
    accepted_ids = filter_new_keys(
        first_by(candidate_ids, ["doc_id"], ARRIVAL_ORDER),
        existing,
        ["doc_id"],
        grouped=True,
    )
    rejected_ids = broadcast_if_small(
        candidate_ids.join(accepted_ids, "message_id", "left_anti").select("message_id")
    )
    return incoming.join(rejected_ids, "message_id", "left_anti"), incoming.join(
        rejected_ids, "message_id", "left_semi"
    )


def scan_collection(
    documents: DataFrame, database: str, collection: str, *fields: str
) -> DataFrame:
    """Return every document in a collection with the requested typed fields and its top-level key count."""
    parsed = with_fields(
        filter_collection(documents, database, collection), "body", *fields
    )
    root_key_count = F.when(F.col("is_object"), count_root_keys(F.col("body")))
    return parsed.select(
        "doc_id", "inserted_at", *fields, root_key_count.alias("root_key_count")
    )


def get_first_documents(documents: DataFrame) -> DataFrame:
    """Return the earliest inserted document in each collection."""
    return first_by(documents, ["ns"], INSERT_ORDER)


def export_documents(documents: DataFrame) -> DataFrame:
    """Add `json_line` (the body including its `_id`) and `id_added`. Both are null unless the body is an object."""
    is_object = F.col("parsed").isNotNull()
    id_value = F.col("parsed._id")
    columns = {
        "json_line": F.when(
            is_object, with_root_id(F.col("body"), id_value, F.col("doc_id"))
        ),
        "id_added": F.when(is_object, ~Json(id_value).is_present()),
    }
    return (
        parse_object(documents, F.col("body"), ID_SCHEMA)
        .withColumns(columns)
        .drop("parsed")
    )


def find_double_inserts(documents: DataFrame) -> DataFrame:
    """Return all duplicated documents, each with its group's earliest id (`kept_doc_id`) and size (`copies`).

    Duplicates have the same collection, the same event id and equivalent JSON bodies. Only documents with
    a repeated event id are fingerprinted, and the aggregation uses fingerprints rather than full bodies.
    """
    with_event_id = with_fields(documents, "body", "event_id").filter(
        F.col("event_id").isNotNull()
    )
    event_keys = materialize(with_event_id.select(*DOCUMENT_KEY, "event_id"))
    duplicate_event_ids = (
        event_keys.groupBy("ns", "event_id").count().filter(F.col("count") > 1)
    )
    candidates = salted_join(
        event_keys, duplicate_event_ids, ["ns", "event_id"], spread_by="doc_id"
    )
    fingerprints = materialize(
        documents.join(candidates, DOCUMENT_KEY, "left_semi").select(
            "ns", *INSERT_ORDER, json_fingerprint(F.col("body")).alias("fingerprint")
        )
    )
    duplicate_groups = (
        fingerprints.groupBy("ns", "fingerprint")
        .agg(
            F.min_by("doc_id", F.struct(*INSERT_ORDER)).alias("kept_doc_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    duplicates = salted_join(
        fingerprints, duplicate_groups, ["ns", "fingerprint"], spread_by="doc_id"
    )
    return duplicates.select(*DOCUMENT_KEY, "kept_doc_id", "copies")
