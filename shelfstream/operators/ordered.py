"""Ordered running aggregates per key that tolerate data skew.

`Window.partitionBy(key)` sends all rows of a hot key to one task. This module instead range-partitions
the rows into partitions of roughly equal size. Windows run within each partition, and a key that spans a
partition boundary carries over the aggregate of its rows in the other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows with the same key, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def over(
        self, value: Column | str, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Spark rescans an unbounded following frame for every row, so `after` reverses the sort order instead.
        direction = F.desc if self.after else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, F.sum, _add)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum the following rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, after=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum non-null preceding value. A struct starting with the sort columns acts like `lag`."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Take the minimum non-null preceding value."""
    return RunningAggregate(value, F.min, F.least)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum non-null following value. A struct starting with the sort columns acts like `lead`."""
    return RunningAggregate(value, F.min, F.least, after=True)


def _partition_carryover(
    partitioned: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the carryover from other partitions for each partition's first and last key (at most two rows each)."""
    boundary_keys = partitioned.groupBy("slice").agg(
        F.array(F.min("key"), F.max("key")).alias("edges")
    )
    boundary_totals = (
        partitioned.join(F.broadcast(boundary_keys), "slice")
        .filter(F.array_contains("edges", F.col("key")))
        .groupBy("slice", "key")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    carryover = [
        agg.over(name, ["key"], ["slice"]).alias(name)
        for name, agg in aggregates.items()
    ]
    return boundary_totals.select(
        "slice", "key", F.struct(*carryover).alias("inherited")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, or over all rows if there are no keys.

    The range partitions are checkpointed because their boundaries are sampled and must be the same for every
    consumer. The size of both broadcasts is bounded by the number of shuffle partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    num_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    partitioned = partitioned.withColumn("key", F.struct(*keys, F.lit(0)))
    local_aggs = {
        name: agg.over(agg.value, ["slice", *keys], order)
        for name, agg in aggregates.items()
    }
    result = partitioned.repartitionById(num_partitions, "slice").withColumns(
        local_aggs
    )
    carryover = dict.fromkeys(aggregates, F.lit(None))
    if num_partitions > 1:
        result = result.join(
            F.broadcast(_partition_carryover(partitioned, aggregates)),
            ["slice", "key"],
            "left",
        )
        carryover = {name: F.col(f"inherited.{name}") for name in aggregates}
    combined_aggs = [
        agg.combine(F.col(name), carryover[name]).alias(name)
        for name, agg in aggregates.items()
    ]
    return result.select(*rows.columns, *combined_aggs)


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles per key from a histogram of distinct integer `value` and `frequency`.

    Ranks are computed in two stages, first across bins of 4,096 consecutive values and then within each
    bin, so no single task sorts all values of a key.
    """
    binned = histogram.filter(F.col("value").isNotNull()).withColumn(
        "bin", F.shiftright("value", 12)
    )
    key_window = Window.partitionBy(*keys)
    bin_offsets = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("frequency").alias("size"))
        .select(
            *keys,
            "bin",
            (F.sum("size").over(key_window.orderBy("bin")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(key_window).alias("total"),
        )
    )
    rank = F.col("below") + F.sum("frequency").over(
        Window.partitionBy(*keys, "bin").orderBy("value")
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("rank") * 100 >= F.col("total") * percentile, F.col("value"))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        binned.join(bin_offsets, [*keys, "bin"])
        .withColumn("rank", rank)
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )
