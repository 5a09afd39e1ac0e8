"""Reports on the current catalog, based on each brand's latest event."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions.text import has_content
from shelfstream.operators.events import current_brands, market_countries

DIMENSIONS = ["brand_category", "ownership_type", "status"]


def _active_brands(messages: DataFrame, *fields: str) -> DataFrame:
    return current_brands(messages, "status", *fields).filter(
        F.col("status") == "ACTIVE"
    )


def summary(messages: DataFrame) -> DataFrame:
    """Aggregate brands over a cube of the dimensions. `totalled` has a bit set for each rolled-up dimension."""
    measures = {
        "brand_count": F.count("*"),
        "custom_fit_count": F.count_if("is_custom_fit_supported"),
        "avg_rating": F.avg("quality_rating"),
        "store_total": F.sum("store_count"),
    }
    return (
        current_brands(
            messages,
            *DIMENSIONS,
            "is_custom_fit_supported",
            "quality_rating",
            "store_count"
        )
        .cube(*DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            *[measure.alias(name) for name, measure in measures.items()]
        )
        .select("totalled", *DIMENSIONS, *measures)
    )


def _rollup_key(
    level: str, country: Column | None = None, channel: Column | None = None
) -> Column:
    fields = {"level": level, "country": country, "channel": channel}
    return F.struct(
        *[F.lit(value).cast("string").alias(name) for name, value in fields.items()]
    )


def _market_rollup_keys(market: Column) -> Column:
    channel_keys = F.transform(
        F.array_compact(market.channels),
        lambda channel: _rollup_key("channel", market.country, channel),
    )
    return F.concat(
        F.array(_rollup_key("all"), _rollup_key("country", market.country)),
        F.coalesce(channel_keys, F.array()),
    )


def compute_market_coverage(messages: DataFrame) -> DataFrame:
    """Count active brands by country and channel, by country, and overall. The grand total row is always present.

    Rollup keys are deduplicated per brand before exploding, which avoids a distinct count.
    """
    markets = F.filter("supported_markets", lambda market: market.country.isNotNull())
    rollup_keys = F.array_distinct(F.flatten(F.transform(markets, _market_rollup_keys)))
    grand_total_row = messages.sparkSession.range(1).select(
        F.inline(F.array(_rollup_key("all")))
    )
    return (
        _active_brands(messages, "is_exclusive", "supported_markets")
        .select(F.inline(rollup_keys), "brand_id", "is_exclusive")
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("level", "country", "channel")
        .agg(
            F.count("brand_id").alias("brand_count"),
            F.count_if("is_exclusive").alias("exclusive_count"),
        )
    )


def get_top_rated_brands(messages: DataFrame, places: int) -> DataFrame:
    """Return the top-rated active brands in each country.

    Spark also applies the limit before the shuffle, so each map task sends only a few brands per country.
    """
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("quality_rating"), "brand_id"
    )
    return (
        _active_brands(messages, "display_name", "quality_rating", "supported_markets")
        .filter(F.col("quality_rating").isNotNull())
        .withColumn("country", F.explode(market_countries()))
        .select(
            "country",
            F.row_number().over(rank_window).alias("place"),
            "brand_id",
            "display_name",
            "quality_rating",
        )
        .filter(F.col("place") <= places)
    )


def find_localization_gaps(messages: DataFrame) -> DataFrame:
    """Find each brand's countries that have no locale with both a marketing name and a tagline."""
    suffix = F.concat(F.lit("_"), "country")
    locales = F.map_values(
        F.map_filter(
            "localization",
            lambda locale, content: locale.endswith(suffix) & content.isNotNull(),
        )
    )
    is_localized = F.exists(
        "locales",
        lambda content: has_content(content.marketingName)
        & has_content(content.tagline),
    )
    gap_type = F.when(F.size("locales") > 0, "incomplete").otherwise("no_locale")
    return (
        current_brands(messages, "status", "supported_markets", "localization")
        .withColumn("country", F.explode(market_countries()))
        .withColumn("locales", F.coalesce(locales, F.array()))
        .filter(~is_localized)
        .select("brand_id", "country", gap_type.alias("gap"), "status")
    )
