"""Key-based prefilters that avoid shuffling wide rows unnecessarily."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfstream.operators.groups import Lookup, null_safe_filter_join
from shelfstream.sources.key_lists import is_listed, scan_split_id
from shelfstream.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words. At KEYS_PER_WORD keys per word, the false positive rate is about 4%.
FILTER_WORDS = 1 << 21
KEYS_PER_WORD = 8
BITS_PER_KEY = 3


def _key_hash(lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in `lookup`, as hashes are type-sensitive and input types may differ."""
    return F.xxhash64(
        *[F.col(key).try_cast(lookup.schema[key].dataType) for key in keys]
    )


class KeyFilter:
    """A blocked Bloom filter over a DataFrame's keys, stored as a broadcast table of bounded size.

    There are no false negatives. The false positive rate grows with the number of keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        key_hash = _key_hash(rows, keys)
        one = F.lit(1).cast("bigint")
        bit_positions = [
            F.shiftright(key_hash, 58 - 6 * i).cast("int") for i in range(BITS_PER_KEY)
        ]
        self._word = F.pmod(key_hash, F.lit(FILTER_WORDS))
        self._bits = reduce(
            type(one).bitwiseOR,
            [F.call_function("shiftleft", one, pos) for pos in bit_positions],
        )
        self._words = rows.groupBy(self._word.alias("filter_word")).agg(
            F.bit_or(self._bits).alias("filter_bits")
        )

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        bits_match = (F.col("filter_word") == self._word) & (
            F.col("filter_bits").bitwiseAND(self._bits) == self._bits
        )
        return rows.join(F.broadcast(self._words), bits_match, how)

    def passing(self, rows: DataFrame) -> DataFrame:
        return self._match(rows, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        return self._match(rows, "left_anti")


class ListFilter:
    """A key filter for Parquet scans that stays selective regardless of the number of keys.

    A row passes if its 64-bit key hash matches one of the `count` lookup keys. Each scan's keys are read one extra time.
    """

    def __init__(
        self,
        lookup: DataFrame,
        keys: Sequence[str],
        scans: Sequence[DataFrame],
        count: int,
    ):
        self._tests = {
            scan: is_listed(scan, _key_hash(lookup, keys), lookup, count)
            for scan in scans
        }

    def passing(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self._tests[rows])

    def failing(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~self._tests[rows])


def build_key_filter(
    lookup: DataFrame, keys: Sequence[str], *tables: DataFrame
) -> KeyFilter | ListFilter:
    """Build a filter for `tables` from the keys of a materialized lookup. A key passes in all tables or in none.

    Use a `ListFilter` if the Bloom filter would be over capacity and every table is a direct Parquet scan.
    """
    all_parquet_scans = tables and all(
        scan_split_id(table) is not None for table in tables
    )
    if all_parquet_scans and (count := lookup.count()) > KEYS_PER_WORD * FILTER_WORDS:
        return ListFilter(lookup, keys, tables, count)
    return KeyFilter(lookup, keys)


def prefiltered_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join wide rows to a narrow lookup table of any size that matches a subset of them.

    A small table is broadcast. Otherwise the rows are prefiltered so that few unmatched rows are shuffled.
    """
    lookup = Lookup(lookup_table, keys)
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.table), lookup.keys)
    return (
        build_key_filter(lookup.table, keys, rows)
        .passing(rows)
        .join(lookup.table, lookup.keys)
    )


def prefiltered_anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join wide rows against a key table of any size, using null-safe equality.

    A small table is broadcast. Otherwise the rows are read twice, and nearly all retained rows skip the shuffle.
    """
    lookup = Lookup(excluded_keys, excluded_keys.columns)
    if lookup.is_small:
        return null_safe_filter_join(
            rows, F.broadcast(lookup.table), lookup.keys, "left_anti"
        )
    key_filter = build_key_filter(lookup.table, lookup.keys, rows)
    return key_filter.failing(rows).union(
        null_safe_filter_join(
            key_filter.passing(rows), lookup.table, lookup.keys, "left_anti"
        )
    )


def _group_and_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_aggs = [
        F.any_value(name).alias(name) for name in rows.columns if name not in keys
    ]
    return (
        rows.groupBy(*keys)
        .agg(*value_aggs, F.count("*").alias("copies"))
        .select(*rows.columns, "copies")
    )


def deduplicate_with_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key and add each key's row count as `copies`. Assumes rows with the same key are identical.

    If all non-key columns are numeric, the rows are cheap to shuffle and are aggregated in one pass. For wider
    rows the keys are counted first, and full rows are shuffled only if their key may be duplicated.
    """
    if all(
        isinstance(field.dataType, NumericType)
        for field in rows.schema
        if field.name not in keys
    ):
        return _group_and_count(rows, keys)
    duplicate_keys = materialize(rows.groupBy(*keys).count().filter(F.col("count") > 1))
    one = F.lit(1).cast("bigint")
    if duplicate_keys.isEmpty():
        return rows.withColumn("copies", one)
    key_filter = build_key_filter(duplicate_keys, keys, rows)
    return (
        key_filter.failing(rows)
        .withColumn("copies", one)
        .unionByName(_group_and_count(key_filter.passing(rows), keys))
    )
