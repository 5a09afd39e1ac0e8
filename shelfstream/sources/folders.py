"""File and folder operations on any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from shelfstream.sources.endpoints import Endpoint, Place


class Folder:
    """A path accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: Place):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(Endpoint.of(path).path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host, as Spark reports it."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, as other libraries require."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def created_for_now(self) -> Iterator[None]:
        """Create the folder, which must not exist, and delete it when the context exits."""
        self.create_temporary()
        try:
            yield
        finally:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)

    def partitions(self, column: str) -> list[str]:
        """List the partition values of subfolders named `column=value`."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return [
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        ]

    def last_number(self, column: str, last_known: int = 0) -> int:
        """Return the highest N among `column=N` entries, or 0 if there are none. N must be contiguous from 1.

        Uses exponential search from `last_known`, so a million entries take about 40 requests and no listing.
        """

        def is_missing(offset: int) -> bool:
            return not self._system.exists(
                self._path.suffix(f"/{column}={last_known + offset}")
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            last_known
            + bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read_text(self) -> str:
        """Read a small text file at this path."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not exist."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, path: str) -> None:
        """Rename the folder to `path`, which must not exist."""
        target = Folder(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self._path.toString()} to {path}")


def write_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, even on storage that implements rename as a copy."""
    staging_file = Folder(
        spark, f"{path.rpartition('/')[0]}/_staging/{uuid.uuid4().hex}"
    )
    staging_file.write_text(text)
    staging_file.move_to(path)
