"""Read and write WARC 1.1 records (ISO 28500)."""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.files import open_archive, read_archives

HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps the output columns of `read_warc` to WARC header fields.
COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
}

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_ROWS_PER_BATCH = 256


def digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into (headers, payload). Any other block is returned entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def build_gzip_record(
    fields: dict[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record, adding its block digest and length, as a separate gzip member so readers can seek to it."""
    fields = fields | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [
            b"WARC/1.1\r\n",
            header.encode("utf-8", "replace"),
            b"\r\n",
            block,
            b"\r\n\r\n",
        ]
    )
    return zlib.compress(record, compression_level, wbits=31)


def parse_records(content: bytes | BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and block. Raise `ValueError` on a corrupt record."""
    stream = io.BytesIO(content) if isinstance(content, bytes) else content
    is_gzipped = stream.read(2) == b"\x1f\x8b"
    stream.seek(0)
    if is_gzipped:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"), 1 << 20)
    while version := stream.readline():
        lines = iter(lambda: stream.readline().decode("utf-8", "replace").strip(), "")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        block = stream.read(int(fields["content-length"]))
        checksum = fields.get("warc-block-digest", "")
        if stream.read(4) != b"\r\n\r\n" or (
            re.fullmatch("sha256:[0-9a-f]{64}", checksum) and checksum != digest(block)
        ):
            raise ValueError(
                f"the block of {fields.get('warc-record-id')} is not as declared"
            )
        yield fields, block


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        with open_archive(**file) as content:
            for fields, block in parse_records(content):
                is_http = fields.get("content-type", "").startswith("application/http")
                row = {
                    column: fields.get(name.lower()) for column, name in COLUMNS.items()
                }
                yield row | {
                    "path": file["path"],
                    "payload": split_http(block)[1] if is_http else block,
                }


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of WARC files into one row per record, with `path`, the `COLUMNS` and the stored `payload`."""
    string_cols = ["path", *COLUMNS]
    arrow_schema = pa.schema(
        [*((name, pa.string()) for name in string_cols), ("payload", pa.binary())]
    )
    spark_schema = ", ".join(
        [*(f"{name} STRING" for name in string_cols), "payload BINARY"]
    )
    files = read_archives(spark, input_dir, "*.{warc,warc.gz}")
    records = files.mapInArrow(
        lambda batches: to_record_batches(_parse_files(batches), arrow_schema),
        spark_schema,
    )
    return records.withColumn("date", F.try_to_timestamp("date"))
