"""Brand change history. Events are ordered by event time, so late arrivals are sequenced correctly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.operators.events import (
    EVENT_ORDER,
    extract_brand_events,
    extract_events,
    market_countries,
)
from shelfstream.operators.fields import evaluate_once
from shelfstream.operators.groups import last_by
from shelfstream.operators.ordered import (
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from shelfstream.sources.scratch import materialize


def build_status_periods(messages: DataFrame) -> DataFrame:
    """Collapse each brand's consecutive events with the same status into one validity period.

    A period's event count is the number of events remaining at its start minus the number at the next period's start.
    """
    events = with_running_aggregates(
        extract_brand_events(messages, "status"),
        keys=["brand_id"],
        order=EVENT_ORDER,
        previous=max_before(F.struct(*EVENT_ORDER, "status")),
        later_events=sum_after(F.lit(1)),
    )
    is_period_start = F.col("previous").isNull() | ~F.col("previous.status").eqNullSafe(
        F.col("status")
    )
    events_left = (F.col("later_events") + 1).alias("events_left")
    periods = with_running_aggregates(
        materialize(
            events.filter(is_period_start).select(
                "brand_id", *EVENT_ORDER, "status", events_left
            )
        ),
        keys=["brand_id"],
        order=EVENT_ORDER,
        earlier_periods=sum_before(F.lit(1)),
        following=min_after(F.struct(*EVENT_ORDER, "events_left")),
    )
    return periods.select(
        "brand_id",
        (F.col("earlier_periods") + 1).cast("int").alias("period_number"),
        "status",
        F.col("event_time").alias("valid_from"),
        F.col("following.event_time").alias("valid_to"),
        (F.col("events_left") - F.zeroifnull("following.events_left")).alias(
            "event_count"
        ),
    )


def find_market_changes(messages: DataFrame) -> DataFrame:
    """Find the countries each event adds or removes, relative to the brand's previous event that lists markets."""
    states = (
        extract_events(messages, "brand_id", "event_time", "supported_markets")
        .transform(evaluate_once, countries=market_countries())
        .dropna(subset=["brand_id", "countries"])
        .select("brand_id", *EVENT_ORDER, "countries")
        .distinct()
    )
    prev_countries = F.coalesce("previous.countries", F.array())
    changes = F.create_map(
        F.lit("entered"),
        F.array_except("countries", prev_countries),
        F.lit("left"),
        F.array_except(prev_countries, "countries"),
    )
    return (
        with_running_aggregates(
            states,
            ["brand_id"],
            EVENT_ORDER,
            previous=max_before(F.struct(*EVENT_ORDER, "countries")),
        )
        .select(
            "message_id",
            "brand_id",
            "event_time",
            F.explode(changes).alias("movement", "moved"),
        )
        .select(
            "message_id",
            F.explode("moved").alias("country"),
            "brand_id",
            "movement",
            "event_time",
        )
    )


def count_daily_statuses(messages: DataFrame) -> DataFrame:
    """Count brands by end-of-day status for each day from the topic's first message to its last.

    Events are deduplicated to the latest per brand and day, then aggregated by status and date range. Only
    the aggregated counts are exploded into daily rows.
    """
    first_day, last_day = messages.select(
        F.to_date(F.min("publish_time")), F.to_date(F.max("publish_time"))
    ).first()
    events = (
        extract_events(messages, "brand_id", "event_time", "status")
        .filter(F.col("brand_id").isNotNull())
        .withColumn("since", F.greatest(F.to_date("event_time"), F.lit(first_day)))
    )
    next_change_date = F.lead("since").over(
        Window.partitionBy("brand_id").orderBy("since")
    )
    return (
        last_by(events, ["brand_id", "since"], EVENT_ORDER)
        .withColumn("until", F.least(F.date_sub(next_change_date, 1), F.lit(last_day)))
        .filter(F.col("since") <= F.col("until"))
        .groupBy("status", "since", "until")
        .count()
        .withColumn("status_day", F.explode(F.sequence("since", "until")))
        .groupBy("status_day", "status")
        .agg(F.sum("count").alias("brand_count"))
    )
