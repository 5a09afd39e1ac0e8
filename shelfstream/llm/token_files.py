"""Read and write a corpus as a single stream of token ids, stored in Simple-8b encoded binary files.

The stream is the concatenation of the files in name order. A file is a sequence of chunks of complete documents:

    magic "S8B1" | CRC-32 of the body (4 bytes) | size of the body (8) | number of documents (8)
    body: per-document id (8), token count (4) and has-id flag (4) | encoded ids | zero padding to 8-byte alignment

All numbers are little-endian, and the encoded words are 8-byte aligned, so files can be memory-mapped.
The Parquet table `index` in the same folder stores each file's start offset in the stream.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.arrays import sizes_to_offsets
from shelfstream.llm.files import new_file, new_folder, read_files
from shelfstream.llm.runtime import (
    replace_invalid_utf8,
    release_unused_memory,
    stage_table,
    select_texts,
)
from shelfstream.llm.simple8b import CodedIds
from shelfstream.llm.tokenizing import Encoder, worker_encoder
from shelfstream.llm.words import chunk_batches
from shelfstream.operators.groups import broadcast_if_small
from shelfstream.operators.ordered import sum_before, with_running_aggregates

CHUNK_TEXT_BYTES = 1 << 20
CHUNKS_PER_FILE = 32

_MAGIC = b"S8B1"
_CHUNK_HEADER = struct.Struct("<4sIQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")])


def _encode_chunk(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[bytes, int]:
    """Tokenize a batch of documents and return the serialized chunk and its token count."""
    ids, offsets = encoder.encode(batch["text"])
    encoded = CodedIds.encode(np.insert(ids, offsets[1:], end_id))
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"] = batch["doc_id"].fill_null(0), np.asarray(
        batch["doc_id"].is_valid()
    )
    documents["n_tokens"] = np.diff(offsets) + 1
    body = documents.tobytes() + encoded.to_bytes()
    body += bytes(-len(body) % 8)
    return (
        _CHUNK_HEADER.pack(_MAGIC, zlib.crc32(body), len(body), len(documents)) + body,
        encoded.count,
    )


def read_chunks(content: bytes | memoryview) -> Iterator[tuple[np.ndarray, CodedIds]]:
    """Yield the document table and encoded ids of each chunk in a file. Raises `ValueError` on a corrupt chunk."""
    remaining = memoryview(content)
    while len(remaining):
        if len(remaining) < _CHUNK_HEADER.size:
            raise ValueError("the token file ends inside a chunk header")
        magic, checksum, size, n_documents = _CHUNK_HEADER.unpack_from(remaining)
        body = remaining[_CHUNK_HEADER.size :][:size]
        remaining = remaining[_CHUNK_HEADER.size :][size:]
        if magic != _MAGIC or len(body) != size or zlib.crc32(body) != checksum:
            raise ValueError("the token file has a damaged chunk")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        yield documents, CodedIds.from_bytes(body[documents.nbytes :])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new folder in ascending `doc_id` order.

    `tokenizer_file` is read only on the driver. Rows are not deduplicated: null ids sort first, and rows that share
    an id are ordered by text hash. A null or empty text produces only `end_id`, and a very long text gets its own
    chunk. Empty input produces a folder with an empty index.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = replace_invalid_utf8(
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with new_folder(spark, folder) as output_dir:

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            release_unused_memory()
            indexed_batches = enumerate(chunk_batches(batches, CHUNK_TEXT_BYTES))
            for file_idx, group in groupby(
                indexed_batches, lambda item: item[0] // CHUNKS_PER_FILE
            ):
                name = f"tokens-{TaskContext.get().partitionId():07}-{file_idx:05}.s8b"
                n_documents = 0
                n_tokens = 0
                with new_file(output_dir, name) as stream:
                    for _, batch in group:
                        chunk, count = _encode_chunk(
                            batch, worker_encoder(definition.value), end_id
                        )
                        stream.write(chunk)
                        n_documents, n_tokens = (
                            n_documents + len(batch),
                            n_tokens + count,
                        )
                yield pa.record_batch(
                    {
                        "file": [name],
                        "n_documents": [n_documents],
                        "n_tokens": [n_tokens],
                    }
                )

        files = stage_table(
            sorted_df.mapInArrow(
                write_partition, "file STRING, n_documents LONG, n_tokens LONG"
            )
        )
        with_running_aggregates(
            files, [], ["file"], start=sum_before("n_tokens")
        ).write.parquet(f"{output_dir}/index")


def _decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_unused_memory()
    for batch in batches:
        for start, content in zip(batch["start"].to_pylist(), batch["content"]):
            for documents, encoded in read_chunks(content.as_buffer()):
                offsets = sizes_to_offsets(documents["n_tokens"])
                buffers = [
                    None,
                    pa.py_buffer(4 * offsets),
                    pa.py_buffer(encoded.decode()),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"], mask=documents["has_id"] == 0
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), len(documents), buffers
                        ).cast(pa.binary()),
                    }
                )
                start += encoded.count


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""
    files = read_files(spark, folder, "*.s8b").withColumn(
        "file", F.substring_index("path", "/", -1)
    )
    index = spark.read.parquet(f"{folder}/index").select("file", "start")
    missing = index.join(files.select("file"), "file", "left_anti").first()
    if missing is not None:
        raise FileNotFoundError(f"{folder}/{missing.file}")
    files_with_offsets = files.join(broadcast_if_small(index), "file").select(
        "start", "content"
    )
    return files_with_offsets.mapInArrow(
        _decode_files, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )
