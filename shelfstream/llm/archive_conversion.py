"""Convert legacy ARC files to WARC with payload deduplication.

The first pass lists the records with their payload digests, and only this metadata is shuffled to find duplicates.
The second pass converts each ARC file to one WARC file and looks up its duplicates in a staged revisit list, so archive
contents are never shuffled. Record IDs are derived from each record's URL, date, archive and offset, so rerunning a
conversion produces byte-identical output.
"""

import hashlib
import ipaddress
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfstream.llm import warc
from shelfstream.llm.arc import ArcRecord, CorruptSpan, read_arc
from shelfstream.llm.files import (
    new_file,
    new_folder,
    open_archive,
    read_archives,
    read_if_present,
)
from shelfstream.llm.runtime import stage_table
from shelfstream.operators.groups import lookup_join
from shelfstream.sources.folders import Folder

MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 1

# Maps ARC version 2 header fields with no WARC equivalent to the extension fields that preserve them.
_EXTENSION_HEADERS = {
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_URL_SAFE_CHARS = "".join(
    chr(code) for code in range(0x21, 0x7F) if chr(code) not in '<>"'
)

_LISTING_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("archive", "record_id", "url", "date", "payload_digest", "problem")
    ]
    + [(name, pa.int64()) for name in ("offset", "payload_bytes")]
)


def _build_warc_identity(archive: str, record: ArcRecord) -> dict[str, str]:
    """Return the WARC record ID, target URI and timestamp for an ARC record."""
    url = quote(record.url, _URL_SAFE_CHARS, errors="surrogateescape")
    date = record.date.isoformat().replace("+00:00", "Z")
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {archive} {record.offset}"
    )
    return {"record_id": f"<urn:uuid:{record_uuid}>", "url": url, "date": date}


def _split_headers_and_payload(record: ArcRecord) -> tuple[bytes, bytes]:
    return (
        warc.split_http(record.block)
        if record.url[:4].lower() == "http"
        else (b"", record.block)
    )


@lru_cache(maxsize=4096)
def _parse_ip_address(text: str) -> str | None:
    """Return the IP address, or None for the invalid or unspecified values that ARC uses as placeholders."""
    try:
        return None if ipaddress.ip_address(text).is_unspecified else text
    except ValueError:
        return None


def _read_archive_records(file: dict) -> Iterator[ArcRecord | CorruptSpan]:
    with open_archive(file["path"], file["content"]) as content:
        yield from read_arc(content)


def _list_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        for record in _read_archive_records(file):
            location = {"archive": file["archive"], "offset": record.offset}
            if isinstance(record, CorruptSpan):
                yield location | {"problem": record.problem}
            elif not record.describes_file:
                _, payload = _split_headers_and_payload(record)
                payload_metadata = {
                    "payload_digest": warc.digest(payload),
                    "payload_bytes": len(payload),
                }
                yield location | payload_metadata | _build_warc_identity(
                    file["archive"], record
                )


def _find_revisits(
    records_df: DataFrame, order: Sequence[Column | str], min_bytes: int
) -> DataFrame:
    """Collect, per archive, the records that duplicate an earlier payload, each with its `original` record."""
    sort_key = F.struct(
        *order, F.col("archive").alias("in_archive"), F.col("offset").alias("at_offset")
    )
    eligible_df = records_df.where(F.col("payload_bytes") >= min_bytes)
    originals_df = (
        eligible_df.groupBy("payload_digest")
        .agg(
            F.min_by(F.struct("record_id", "url", "date"), sort_key).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return (
        lookup_join(
            eligible_df, originals_df, ["payload_digest"], spread_by="record_id"
        )
        .where(F.col("record_id") != F.col("original.record_id"))
        .groupBy("archive")
        .agg(F.collect_list(F.struct("offset", "original")).alias("revisits"))
    )


@contextmanager
def _stage_revisit_lists(
    revisits: DataFrame, parent: str
) -> Iterator[Callable[[str], dict[int, dict]]]:
    """Write one revisit list per archive to a temporary folder, and yield a function that tasks call to load one."""
    folder = Folder(revisits.sparkSession, f"{unquote(parent)}/_revisits")
    uri = folder.uri()

    def build_filename(archive: str) -> str:
        return f"{hashlib.sha256(archive.encode()).hexdigest()}.json"

    def write_revisit_lists(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, archive_revisits in zip(
                batch["archive"].to_pylist(), batch["revisits"]
            ):
                with new_file(uri, build_filename(archive)) as stream:
                    stream.write(json.dumps(archive_revisits.as_py()).encode())
            yield batch.select(["archive"])

    def load_originals_by_offset(archive: str) -> dict[int, dict]:
        archive_revisits = json.loads(
            read_if_present(uri, build_filename(archive)) or "[]"
        )
        return {revisit["offset"]: revisit["original"] for revisit in archive_revisits}

    with folder.created_for_now():
        revisits.mapInArrow(write_revisit_lists, "archive STRING").write.format(
            "noop"
        ).mode("append").save()
        yield load_originals_by_offset


def _to_warc_record(
    archive: str, record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC header fields and a content block, as a revisit if `original` is given."""
    identity, (http_headers, payload) = _build_warc_identity(
        archive, record
    ), _split_headers_and_payload(record)
    mime_type = record.header["content_type"]
    fields = {
        "WARC-Type": (
            "metadata"
            if record.describes_file
            else "response" if http_headers else "resource"
        ),
        "WARC-Record-ID": identity["record_id"],
        "WARC-Date": identity["date"],
        "WARC-Target-URI": identity["url"],
        "WARC-IP-Address": _parse_ip_address(record.header["ip_address"]),
        "WARC-Payload-Digest": None if record.describes_file else warc.digest(payload),
        "Content-Type": (
            warc.HTTP_RESPONSE
            if http_headers
            else mime_type if "/" in mime_type else "application/octet-stream"
        ),
    }
    fields |= {
        name: record.header.get(key)
        for key, name in _EXTENSION_HEADERS.items()
        if record.header.get(key) != "-"
    }
    if original is None:
        return fields, record.block
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, http_headers


def _iter_warc_records(
    file: dict, warc_name: str, originals: dict[int, dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield a `warcinfo` record with the date of the archive's first record, followed by all converted records."""
    archive, warcinfo_id = file["archive"], None
    for record in _read_archive_records(file):
        if isinstance(record, CorruptSpan):
            continue
        fields, block = _to_warc_record(archive, record, originals.get(record.offset))
        if warcinfo_id is None:
            warcinfo_id = (
                f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, fields['WARC-Record-ID'])}>"
            )
            warcinfo_fields = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": warcinfo_id,
                "WARC-Date": fields["WARC-Date"],
            }
            body = f"format: WARC File Format 1.1\r\ndescription: {archive}, ARC version {record.version}\r\n"
            yield warcinfo_fields | {
                "WARC-Filename": warc_name,
                "Content-Type": "application/warc-fields",
            }, body.encode()
        yield fields | {"WARC-Warcinfo-ID": warcinfo_id}, block


def _build_warc_name(archive: str) -> str:
    """Build the WARC filename, adding a hash to avoid collisions for archives in subfolders or named `*.arc.arc.gz`."""
    parent, _, name = archive.rpartition("/")
    hash_input = archive if name.endswith(".arc.arc.gz") else parent
    suffix = (
        f"-{hashlib.sha256(hash_input.encode()).hexdigest()[:16]}" if hash_input else ""
    )
    return f"{name.removesuffix('.arc.gz')}{suffix}.warc.gz"


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    order: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = GZIP_LEVEL,
) -> DataFrame:
    """Convert the `.arc` and `.arc.gz` files under a folder into a new folder of `.warc.gz` files.

    HTTP responses become `response` records, other captures `resource` and file descriptions `metadata`. Payloads of
    at least `min_revisit_bytes` are deduplicated: the first record by `order` keeps the payload and the rest become
    `revisit` records that refer to it. `order` may use `date` and `url`; ties are broken by file and offset. Records
    with empty payloads get no special handling.

    Returns the corrupt spans as `archive`, `offset` and `problem`; all surrounding records are still converted. With
    no input files, the output folder is empty.
    """
    root_length = F.length(F.lit(Folder(spark, arc_folder).qualified().rstrip("/")))
    relative_path = F.substr("path", root_length + 2).alias("archive")
    archives_df = read_archives(spark, arc_folder, "*.{arc,arc.gz}").select(
        relative_path, "*"
    )
    records_df = stage_table(
        archives_df.mapInArrow(
            lambda batches: warc.to_record_batches(
                _list_records(batches), _LISTING_SCHEMA
            ),
            from_arrow_schema(_LISTING_SCHEMA),
        )
    )
    revisits_df = _find_revisits(records_df, order, min_revisit_bytes)
    with new_folder(spark, warc_folder) as output_uri, _stage_revisit_lists(
        revisits_df, output_uri
    ) as load_originals:

        def write_warc_files(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                warc_name = _build_warc_name(row["archive"])
                originals = load_originals(row["archive"])
                with new_file(output_uri, warc_name) as stream:
                    for fields, block in _iter_warc_records(row, warc_name, originals):
                        stream.write(warc.build_gzip_record(fields, block, gzip_level))
                yield pa.record_batch({"name": [warc_name]})

        archives_df.mapInArrow(write_warc_files, "name STRING").write.format(
            "noop"
        ).mode("append").save()
    return records_df.where(F.col("problem").isNotNull()).select(
        "archive", "offset", "problem"
    )


def list_captures(spark: SparkSession, warc_folder: str) -> DataFrame:
    """List the captures in a folder of WARC files, with `payload_bytes` and `payload_sha256` of their full payloads.

    Both are computed from the stored bytes. A revisit inherits its original's values, or nulls if that is missing.
    """
    records_df = warc.read_warc(spark, warc_folder).where(
        F.col("record_type").isin("response", "resource", "revisit")
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_sha256": F.sha2("payload", 256),
    }
    header_cols = [
        "record_id",
        "record_type",
        "date",
        "url",
        "refers_to",
        "refers_to_url",
    ]
    captures_df = stage_table(
        records_df.withColumns(payload_cols).select(*header_cols, *payload_cols)
    )
    stored_df = captures_df.where(F.col("record_type") != "revisit")
    revisits_df = captures_df.where(F.col("record_type") == "revisit").drop(
        *payload_cols
    )
    originals_df = stored_df.select(
        F.col("record_id").alias("refers_to"), *payload_cols
    )
    referenced_df = originals_df.join(
        revisits_df.select("refers_to").distinct(), "refers_to"
    )
    return stored_df.unionByName(
        lookup_join(
            revisits_df, referenced_df, ["refers_to"], spread_by="record_id", how="left"
        )
    )


def convert_crawl(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    url_to_id: Callable[[str], Column],
) -> DataFrame:
    """Convert the archives of a crawl whose pages have IDs, and read each page's record back from the new files.

    `url_to_id` takes the name of a URL column and returns the page ID column. The result contains `page_id`, the full
    payload's `payload_bytes` and hex SHA-256 `payload_digest`, `record_type`, the page ID that a revisit `refers_to`,
    `record_id` and `warc_date`. Among duplicate payloads, the page with the smallest ID is the original.

    Every capture produces a row, regardless of size. Repeated captures become revisits of the first by file and offset,
    and null IDs sort first. With no archives, the result is empty. Corrupt input raises `ValueError`, since pages would
    be missing; `convert_archives` reports it instead.
    """
    corrupt_span = convert_archives(
        spark, arc_folder, warc_folder, order=[url_to_id("url")]
    ).first()
    if corrupt_span is not None:
        raise ValueError(
            f"{corrupt_span.archive} is damaged at byte {corrupt_span.offset}: {corrupt_span.problem}"
        )
    return list_captures(spark, warc_folder).select(
        url_to_id("url").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha256").alias("payload_digest"),
        "record_type",
        url_to_id("refers_to_url").alias("refers_to"),
        "record_id",
        F.col("date").alias("warc_date"),
    )
