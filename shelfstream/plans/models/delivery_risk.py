"""Failure risk scoring for first delivery attempts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.deliveries import DELIVERY_KEY, is_ack
from shelfstream.operators.groups import first_by, salted_join
from shelfstream.operators.messages import check_syntax, message_size
from shelfstream.sources.scratch import materialize

# Grouping hierarchy, from coarse to fine: the first column, the first two, then all three.
LEVELS = ["is_accepted", "subscription_name", "size_band"]
SIZE_BUCKETS_PER_DOUBLING = 4

# Sample size at which a group's observed failure rate has the same weight as its parent group's rate.
PRIOR_SAMPLE_SIZE = 20


def score_failure_risk(
    deliveries: DataFrame, messages: DataFrame, start: datetime
) -> DataFrame:
    """Score first delivery attempts at or after `start`, using earlier first attempts as training data.

    The risk is the historical failure rate for the same subscription, syntax validity and size bucket.
    Each group's rate is shrunk towards its parent's, more strongly for smaller samples. The model uses
    only counts, so it trains in a single pass and is deterministic.
    """
    size_bucket = F.floor(F.log2(message_size() + 1) * SIZE_BUCKETS_PER_DOUBLING)
    features = (
        check_syntax(messages)
        .select("message_id", "is_accepted", size_bucket.alias("size_band"))
        .distinct()
    )
    first_attempts = materialize(
        first_by(deliveries, DELIVERY_KEY, ["delivered_at", "delivery_id"])
        .select(
            *DELIVERY_KEY,
            (~is_ack()).alias("failed"),
            (F.col("delivered_at") < F.lit(start)).alias("is_past")
        )
        .join(features, "message_id")
    )
    risk = F.lit(0.5)
    for depth in range(1, len(LEVELS) + 1):
        window = Window.partitionBy(*LEVELS[:depth])
        risk = (F.sum("failures").over(window) + PRIOR_SAMPLE_SIZE * risk) / (
            F.sum("cases").over(window) + PRIOR_SAMPLE_SIZE
        )
    group_risks = (
        first_attempts.groupBy(LEVELS)
        .agg(
            F.count_if("is_past").alias("cases"),
            F.count_if(F.col("is_past") & F.col("failed")).alias("failures"),
        )
        .select(*LEVELS, risk.alias("risk"))
    )
    scored = salted_join(
        first_attempts.filter(~F.col("is_past")),
        group_risks,
        LEVELS,
        spread_by="message_id",
    )
    return scored.select(*DELIVERY_KEY, "failed", "risk")
