"""Approximate topic traffic metrics. Only fixed-size sketches are shuffled, never raw brand IDs or keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.events import extract_events

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_PRECISION = 14

# Minimum fraction of rows for a hot key. Tracking MAX_TRACKED_KEYS keys keeps the count error below a third of it.
HOT_KEY_SHARE = 0.0015
MAX_TRACKED_KEYS = 10_000
NUM_MERGE_TASKS = 64


def estimate_active_brands(messages: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct brand counts for each day with events.

    The seven-day estimate comes from the union of the daily HyperLogLog sketches.
    """
    daily_sketches = (
        extract_events(messages, "brand_id")
        .filter(F.col("brand_id").isNotNull())
        .groupBy(F.to_date("publish_time").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("brand_id"), SKETCH_PRECISION).alias("sketch"))
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("publish_day"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "day_brands"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_brands"),
        )
        .filter(F.col("day_brands").isNotNull())
    )


def find_hot_keys(messages: DataFrame) -> DataFrame:
    """Return ordering keys estimated to account for at least `HOT_KEY_SHARE` of the keyed rows.

    Frequent-item sketches are merged across several tasks, so no single task receives a sketch from every file.
    The partial estimates are then summed.
    """
    keyed_messages = messages.filter(F.col("ordering_key").isNotNull())
    return (
        keyed_messages.groupBy(F.pmod(F.spark_partition_id(), F.lit(NUM_MERGE_TASKS)))
        .agg(
            F.expr(
                f"approx_top_k(ordering_key, {MAX_TRACKED_KEYS}, {MAX_TRACKED_KEYS})"
            ).alias("frequent")
        )
        .select(F.inline("frequent"))
        .groupBy(F.col("item").alias("ordering_key"))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", keyed_messages.select(F.count("*")).scalar())
        .filter(F.col("estimated_rows") >= HOT_KEY_SHARE * F.col("total_rows"))
    )
