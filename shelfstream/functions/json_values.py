"""Typed accessors for JSON values stored as VARIANT."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfstream.functions.instants import from_epoch_seconds, parse_iso_timestamp
from shelfstream.layout import BOOLEAN, DOUBLE, TIMESTAMP, INT, STRING


@dataclass(frozen=True, eq=False)
class Json:
    """A lazy reference to a path in a VARIANT column. Typed accessors return null on a JSON type mismatch.

    Extracting an object from a VARIANT rebuilds it, which costs about as much as parsing it. To avoid that,
    `value[key]` only extends the path, and each accessor reads its value directly from the root.
    """

    root: Column
    path: str = "$"

    def __getitem__(self, key: str) -> "Json":
        return Json(self.root, f"{self.path}['{key}']")

    def at(self, keys: Iterable[str]) -> "Json":
        return reduce(getitem, keys, self)

    def cast(self, data_type: str) -> Column:
        """Cast the value using Spark's lenient conversion rules, returning null on failure."""
        return F.try_variant_get(self.root, self.path, data_type)

    def variant(self) -> Column:
        return self.root if self.path == "$" else self.cast("variant")

    def type_name(self) -> Column:
        return F.schema_of_variant(self.variant())

    def is_present(self) -> Column:
        """Check whether the value is neither missing nor JSON null."""
        return F.coalesce(self.type_name() != "VOID", F.lit(False))

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_list(self) -> Column:
        return self.cast("array<struct<>>").isNotNull()

    def is_number(self) -> Column:
        return self.type_name().rlike("^(BIGINT|DECIMAL|DOUBLE)")

    def keys(self) -> Column:
        return F.map_keys(self.cast("map<string, struct<>>"))

    def members(self) -> Column:
        """Return an object's keys and values as MAP<STRING, VARIANT>."""
        return self.cast("map<string, variant>")

    def items(self) -> Column:
        """Return an array's elements as ARRAY<VARIANT>."""
        return self.cast("array<variant>")

    def as_string(self) -> Column:
        # Every JSON value casts to STRING, but only a string casts to BINARY.
        return self.cast("binary").cast("string")

    def as_boolean(self) -> Column:
        return F.when(self.type_name() == "BOOLEAN", self.cast("boolean"))

    def as_int(self) -> Column:
        """Read a 32-bit integer written in any numeric notation."""
        int_value = self.cast("int")
        return F.when(self.type_name() == "BIGINT", int_value).when(
            self.is_number() & (self.cast("decimal(38, 28)") == int_value), int_value
        )

    def as_long(self) -> Column:
        """Read a 64-bit integer written without a fraction or exponent."""
        return F.when(self.type_name() == "BIGINT", self.cast("bigint"))

    def as_double(self) -> Column:
        return F.when(self.is_number(), self.cast("double"))

    def as_instant(self) -> Column:
        """Read a timestamp from an ISO-8601 string or numeric epoch seconds."""
        epoch_timestamp = F.when(self.is_number(), from_epoch_seconds(self.variant()))
        return F.coalesce(parse_iso_timestamp(self.as_string()), epoch_timestamp)

    def as_scalar(self, data_type: DataType) -> Column:
        """Read the value as one of the event schema's scalar types."""
        accessors = {
            STRING: self.as_string,
            BOOLEAN: self.as_boolean,
            INT: self.as_int,
            DOUBLE: self.as_double,
            TIMESTAMP: self.as_instant,
        }
        return accessors[data_type]()
