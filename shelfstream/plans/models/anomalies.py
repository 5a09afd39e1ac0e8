"""Anomaly detection for events, based on each source system's history.

An event's features are its categorical values, ID and date patterns, numeric magnitudes and schema
violations. No feature is inherently anomalous. A feature is flagged if it was rare in the system's events on
previous days, so a faulty release is detected on its first day regardless of its event volume. Systems with
insufficient history fall back to a global baseline built from all systems' events to date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.layout import DOUBLE, FIELDS, INT
from shelfstream.operators.fields import parse_object_trees, tree_field, tree_findings
from shelfstream.operators.groups import Lookup, broadcast_if_small, lookup_join
from shelfstream.operators.messages import attribute, message_size, message_text
from shelfstream.sources.scratch import materialize_as_table

# A feature is common if it occurs in at least this fraction of a baseline's events, and at least twice.
COMMON_FEATURE_THRESHOLD = 0.005
# Minimum number of events on previous days for a system to use its own baseline.
MIN_BASELINE_EVENTS = 100

CATEGORICAL_FIELDS = [
    "event_type",
    "event_version",
    "environment",
    "status",
    "ownership_type",
    "tax_category",
]
PATTERN_FIELDS = [
    "event_id",
    "brand_id",
    "trace_id",
    "event_timestamp",
    "introduced_date",
    "last_reviewed_date",
]
NUMERIC_FIELDS = [
    name for name, field in FIELDS.items() if field.data_type in (INT, DOUBLE)
]


def _magnitude(number: Column) -> Column:
    """Return the sign and order of magnitude, such as "+1e2" for 340."""
    sign = F.when(number < 0, "-").otherwise("+")
    return F.concat(sign, F.lit("1e"), F.log10(F.abs(number) + 1).try_cast("int"))


def _event_features() -> Column:
    def get_field_text(name: str) -> Column:
        return tree_field(name).cast("string")

    delay_seconds = F.unix_seconds("publish_time") - F.unix_seconds(
        tree_field("event_timestamp").as_instant()
    )
    features = {
        **{f"{name} is": get_field_text(name) for name in CATEGORICAL_FIELDS},
        **{
            f"{name} looks like": F.regexp_replace(
                get_field_text(name), r"\b[0-9a-f]{8,}\b|\d+", "#"
            )
            for name in PATTERN_FIELDS
        },
        **{
            f"{name} is about": _magnitude(tree_field(name).as_double())
            for name in NUMERIC_FIELDS
        },
        "delay in minutes is about": _magnitude((delay_seconds / 60).cast("bigint")),
        "size in bytes is about": _magnitude(message_size()),
        "routing attribute matches": F.when(
            attribute("eventType") == get_field_text("event_type"), "event_type"
        ),
    }
    feature_columns = [
        F.concat(F.lit(f"{label} "), F.coalesce(value, F.lit("nothing")))
        for label, value in features.items()
    ]
    return F.concat(F.array(*feature_columns), tree_findings())


def _compute_baselines(events: DataFrame) -> DataFrame:
    """Return the number of prior events and their common features per system and day.

    An empty `system` array identifies the global baseline, which also includes the current day. The feature lists
    are bounded in size, because each common feature accounts for a minimum fraction of all feature occurrences.
    """
    global_key = F.struct(
        F.array().cast("array<string>").alias("system"),
        F.date_sub("day", 1).alias("since"),
    )
    baseline_events = events.select(
        "day",
        "traits",
        F.inline(F.array(F.struct("system", F.col("day").alias("since")), global_key)),
    )
    running_count = F.sum("count").over(Window.partitionBy("system").orderBy("day"))
    history = (
        baseline_events.groupBy("system", "day")
        .count()
        .select(
            "system",
            "day",
            (running_count - F.col("count") * F.size("system")).alias("history"),
        )
        .filter((F.size("system") == 0) | (F.col("history") >= MIN_BASELINE_EVENTS))
    )
    feature_window = Window.partitionBy("system", "trait").orderBy("since")
    feature_counts = (
        baseline_events.select("system", "since", F.explode("traits").alias("trait"))
        .groupBy("system", "trait", "since")
        .agg(
            F.sum(F.count("*")).over(feature_window).alias("seen"),
            F.lead("since").over(feature_window).alias("until"),
        )
    )
    is_current = (F.col("since") < F.col("day")) & (
        F.col("until").isNull() | (F.col("day") <= F.col("until"))
    )
    min_count = F.greatest(
        COMMON_FEATURE_THRESHOLD * F.col("history"), F.least(F.lit(2), F.col("history"))
    )
    common_features = feature_counts.join(broadcast_if_small(history), "system").filter(
        is_current & (F.col("seen") >= min_count)
    )
    return (
        common_features.unionByName(history, allowMissingColumns=True)
        .groupBy("system", "day", "history")
        .agg(F.collect_list("trait").alias("usual"))
    )


def score_anomalies(messages: DataFrame) -> DataFrame:
    """Return each event with its anomalous features, their count as `score`, and the `baseline` used."""
    events = materialize_as_table(
        parse_object_trees(messages, message_text())
        .select(
            "message_id",
            "publish_time",
            F.to_date("publish_time").alias("day"),
            # Wrap the source system in an array to make the join key null-safe.
            F.array(tree_field("source_system").as_string()).alias("system"),
            _event_features().alias("traits"),
        )
        .distinct()
    )
    baselines = Lookup(_compute_baselines(events), ["system", "day"])
    baseline_keys = baselines.table.select(
        "system", "day", F.lit(True).alias("has_own")
    )
    keyed_events = lookup_join(
        events, baseline_keys, ["system", "day"], spread_by="message_id", how="left"
    ).withColumns(
        {
            "source_system": F.col("system")[0],
            "system": F.when(F.col("has_own"), F.col("system")).otherwise(F.array()),
        }
    )
    return (
        baselines.join(keyed_events, spread_by="message_id")
        .withColumn("odd_traits", F.sort_array(F.array_except("traits", "usual")))
        .select(
            "message_id",
            "source_system",
            "publish_time",
            (F.size("odd_traits") > 0).alias("is_unusual"),
            F.size("odd_traits").alias("score"),
            "odd_traits",
            F.when(F.col("has_own"), "own system")
            .otherwise("all systems")
            .alias("baseline"),
            F.col("history").alias("baseline_events"),
        )
    )
