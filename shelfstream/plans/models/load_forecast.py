"""A seasonal forecast of the topic's hourly volume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)


def forecast_hourly_load(
    messages: DataFrame, start: datetime, horizon_hours: int
) -> DataFrame:
    """Return hourly `forecast` and `actual` message counts for `horizon_hours` hours from `start`.

    The forecast is the median count before `start` for the same hour of day and day type (weekday or weekend).
    Hours without messages count as 0, and the median is robust to isolated spikes.
    """
    hourly_counts = messages.groupBy(
        F.date_trunc("hour", "publish_time").alias("hour_start")
    ).agg(F.count_distinct("message_id").alias("actual"))
    first_hour = hourly_counts.select(
        F.least(F.min("hour_start"), F.lit(start)).alias("first")
    )
    hour_range = F.sequence(
        "first", F.lit(start + (horizon_hours - 1) * HOUR), F.lit(HOUR)
    )
    series = (
        first_hour.select(F.explode(hour_range).alias("hour_start"))
        .join(hourly_counts, "hour_start", "left")
        .fillna(0)
    )

    is_past = F.col("hour_start") < F.lit(start)
    is_weekend = F.weekday("hour_start") >= 5
    historical_median = F.median(F.when(is_past, F.col("actual")))
    forecast = F.coalesce(
        historical_median.over(Window.partitionBy(F.hour("hour_start"), is_weekend)),
        historical_median.over(Window.partitionBy(F.hour("hour_start"))),
        F.lit(0.0),
    )
    return series.withColumn("forecast", forecast).filter(~is_past)
