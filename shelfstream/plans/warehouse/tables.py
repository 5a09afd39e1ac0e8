"""Warehouse child tables, built by flattening the arrays and maps in events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import split_once
from shelfstream.operators.events import (
    EVENT_ORDER,
    current_brands,
    extract_events,
    events,
)
from shelfstream.operators.fields import fence
from shelfstream.operators.groups import salted_join
from shelfstream.sources.scratch import materialize

TAG_KINDS = {
    "segment": "segments",
    "fit": "standard_fit_types",
    "certification": "certifications",
}


def flatten_markets(messages: DataFrame) -> DataFrame:
    """Return one row per event, market and channel. A market without channels gets one row with channel number 0."""
    return (
        events(messages, "brand_id", "supported_markets")
        .transform(fence, "supported_markets")
        .select(
            "message_id",
            "brand_id",
            F.posexplode("supported_markets").alias("market_place", "market"),
        )
        .select(
            "*", F.posexplode_outer("market.channels").alias("channel_place", "channel")
        )
        .select(
            "message_id",
            (F.col("market_place") + 1).alias("market_number"),
            F.zeroifnull(F.col("channel_place") + 1).alias("channel_number"),
            "brand_id",
            "market.country",
            "market.currency",
            "channel",
        )
    )


def locales(messages: DataFrame) -> DataFrame:
    """Return one row per current brand and locale."""
    language, region = split_once(F.col("locale"), "_")
    return (
        current_brands(messages, "localization")
        .select("brand_id", F.explode("localization").alias("locale", "texts"))
        .filter(F.col("texts").isNotNull())
        .select(
            "brand_id",
            "locale",
            language.alias("language"),
            region.alias("region"),
            F.col("texts.marketingName").alias("marketing_name"),
            "texts.tagline",
        )
    )


def assets(messages: DataFrame) -> DataFrame:
    """Return one row per brand, asset role and URL referenced by any event.

    An asset is in use if the brand's latest event references it. Including that event in the join key, rather than
    joining on the brand alone, reduces skew for brands with many assets.
    """

    def build_asset(role: str, url: Column) -> Column:
        return F.struct(F.lit(role).alias("asset_role"), url.alias("url"))

    gallery = F.coalesce(
        F.transform("brand_gallery", lambda item: build_asset("gallery", item.url)),
        F.array(),
    )
    distinct_assets = F.array_distinct(
        F.array_append(gallery, build_asset("logo", F.col("logo_url")))
    )
    event_assets = materialize(
        extract_events(messages, "brand_id", "event_time", "logo_url", "brand_gallery")
        .filter(F.col("brand_id").isNotNull())
        .select(
            "brand_id",
            "event_time",
            F.struct(*EVENT_ORDER).alias("place"),
            distinct_assets.alias("assets"),
        )
        .distinct()
    )
    latest_events = event_assets.groupBy("brand_id").agg(
        F.max("place").alias("last"), F.lit(True).alias("in_use")
    )
    return (
        event_assets.select("*", F.inline("assets"))
        .filter(F.col("url").isNotNull())
        .groupBy("brand_id", "asset_role", "url")
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max("place").alias("last"),
        )
        .join(latest_events, ["brand_id", "last"], "left")
        .fillna({"in_use": False})
        .drop("last")
    )


def tags(messages: DataFrame) -> DataFrame:
    """Return one row per current brand and distinct tag, with the number of brands that share the tag."""
    tags_by_kind = F.create_map(
        *[
            expr
            for kind, field in TAG_KINDS.items()
            for expr in (F.lit(kind), F.col(field))
        ]
    )
    first_position = F.array_position("tags", F.col("tag")).cast("int")
    brand_tags = materialize(
        current_brands(messages, *TAG_KINDS.values())
        .select("brand_id", F.explode(tags_by_kind).alias("tag_kind", "tags"))
        .withColumn("tag", F.explode(F.array_distinct(F.array_compact("tags"))))
        .select("brand_id", "tag_kind", "tag", first_position.alias("first_position"))
    )
    tag_counts = brand_tags.groupBy("tag_kind", "tag").agg(
        F.count("*").alias("brands_with_tag")
    )
    tags_with_counts = salted_join(
        brand_tags, tag_counts, ["tag_kind", "tag"], spread_by="brand_id"
    )
    return tags_with_counts.select(*brand_tags.columns, "brands_with_tag")
