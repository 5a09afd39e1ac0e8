"""Write binary files from tasks to shared storage and read them back with Spark."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.runtime import configure_session
from shelfstream.sources.folders import Folder

# Archives up to this size are passed to tasks as column values. Tasks stream larger ones directly from storage.
ARCHIVE_VALUE_BYTES = 128 << 20


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the URI of a hidden staging folder and move it to `path` on success. `path` must not already exist."""
    if Folder(spark, path).exists():
        raise FileExistsError(path)
    parent, separator, _ = path.rstrip("/").rpartition("/")
    staging = Folder(spark, f"{parent}{separator}_staging/{uuid.uuid4().hex}")
    staging.create()
    yield staging.uri()
    staging.move_to(path)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write. Task retries overwrite the same file, so they create no duplicates."""
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def read_if_present(folder_uri: str, name: str) -> bytes | None:
    """Read a file that another task may have written, or return None if it does not exist."""
    fs, folder = FileSystem.from_uri(folder_uri)
    if not fs.get_file_info(f"{folder}/{name}").is_file:
        return None
    with fs.open_input_stream(f"{folder}/{name}", compression=None) as stream:
        return stream.read()


def _load_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        configure_session(spark)
        .read.format("binaryFile")
        .load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    )


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return `path` and `content` for files matching the glob `pattern`. Spark limits each file to 2 GB."""
    return _load_binary_files(spark, folder, pattern).select("path", "content")


def read_archives(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Like `read_files`, but for files of any size, to be opened with `open_archive`. Large files have null `content`."""
    files = _load_binary_files(spark, folder, pattern)
    is_small = F.col("length") <= ARCHIVE_VALUE_BYTES
    return (
        files.filter(is_small)
        .select("path", "content")
        .union(files.filter(~is_small).select("path", F.lit(None)))
    )


def open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, file_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(fs.open_input_file(file_path), 8 << 20)
