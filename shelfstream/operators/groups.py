"""Per-key aggregations and joins that tolerate data skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.session import get_shuffle_partitions
from shelfstream.sources.scratch import materialize

# Minimum number of salt buckets to spread a hot key across.
MIN_SALTS = 256

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 48


def _select_row_per_key(
    agg_func, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order)).alias("chosen")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "chosen.*")


def first_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key. With partial aggregation, each task shuffles at most one row per key."""
    return _select_row_per_key(F.min_by, rows, keys, order)


def last_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key. With partial aggregation, each task shuffles at most one row per key."""
    return _select_row_per_key(F.max_by, rows, keys, order)


def with_salt(rows: DataFrame, spread_by: str, num_salts: int = MIN_SALTS) -> DataFrame:
    """Add a `salt` column that distributes each key's rows evenly and is deterministic across task retries."""
    return rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows on salted keys to a lookup table of any size that has few rows per key.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    `rows` is scanned twice and should be cheap to read.
    """
    salted_rows = with_salt(
        rows, spread_by, max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession))
    )
    salted_lookup = (
        salted_rows.select(*keys, "salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def null_safe_filter_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a `left_semi` or `left_anti` join using null-safe equality on the join keys."""
    other_keys = other.select([F.col(key).alias(f"other_{key}") for key in keys])
    return rows.join(
        other_keys,
        reduce(and_, [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]),
        how,
    )


def _size_in_bytes(rows: DataFrame) -> int:
    return (
        rows.select(
            F.sum(F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and, if it is small, add a broadcast hint to avoid shuffling the other."""
    rows = materialize(rows)
    return F.broadcast(rows) if _size_in_bytes(rows) <= MAX_BROADCAST_BYTES else rows


class Lookup:
    """A lookup table of any size with one row per key, materialized and sized once for joins with skewed data."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialize(table)
        self.keys = list(keys)
        self.is_small = _size_in_bytes(self.table) <= MAX_BROADCAST_BYTES

    def join(self, rows: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join rows to the table, using a broadcast join if it is small and a salted join otherwise."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, spread_by, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a single-use `Lookup`."""
    return Lookup(lookup, keys).join(rows, spread_by, how)


def filter_new_keys(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    rising: str | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Return the rows whose keys do not appear in `history`.

    The history is first semi-joined to the incoming keys. For a small batch Spark does this during the scan,
    so the history's key columns are read but not shuffled. `rising` names a column that is determined by the
    keys and tends to increase over time, which lets the scan skip files older than all incoming rows.

    Set `grouped` if the rows are already grouped, and therefore shuffled, by the keys. The semi-join is then
    skipped, the anti-join reuses that partitioning, and both sides are read once. This suits a history that
    has already been pruned by an index.
    """
    if not grouped and history.isEmpty():
        return rows
    if rising is not None:
        history = history.filter(F.col(rising) >= rows.select(F.min(rising)).scalar())
    existing_keys = history.select(*keys)
    if not grouped:
        existing_keys = broadcast_if_small(
            existing_keys.join(rows.select(*keys), list(keys), "left_semi")
        )
    return rows.join(existing_keys, list(keys), "left_anti").select(rows.columns)
