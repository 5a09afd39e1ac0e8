"""Append-only metadata logs for tracking job progress."""

import json

from pyspark.sql import SparkSession

from shelfstream.sources.folders import Folder, write_atomic


class Journal:
    """A single-writer log of JSON entries numbered from 1. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._last = spark, path, 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty."""
        self._last = Folder(self.spark, self.path).last_number("entry", self._last)
        return self._last

    def read(self, entry_number: int):
        return json.loads(
            Folder(self.spark, f"{self.path}/entry={entry_number}").read_text()
        )

    def write(self, entry_number: int, entry) -> None:
        write_atomic(self.spark, f"{self.path}/entry={entry_number}", json.dumps(entry))

    def first(self, default):
        """Return the first entry, initializing it to `default` if the journal is empty."""
        if not self.last_number():
            self.write(1, default)
        return self.read(1)
