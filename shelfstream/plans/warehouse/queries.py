"""Queries that write the warehouse tables and read them back."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.jobs import brand_table
from shelfstream.plans.warehouse import tables
from shelfstream.plans.warehouse.evolving import EvolvingTable
from shelfstream.sources.readers import load_table, load_tables, table_path
from shelfstream.sources.scratch import resolve_output_folder
from shelfstream.sources.writers import replace_table
from shelfstream.streaming import ingest


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "inbound_messages")


def warehouse_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into a flat, typed table of brand events, partitioned by day."""
    output = resolve_output_folder(spark, output)
    ingest.warehouse_events_job(spark, table_path(data_dir, "inbound_messages"), output)
    return ingest.read_warehouse_events(spark, output)


def warehouse_markets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten every event's markets and sales channels into a child table."""
    return replace_table(
        tables.flatten_markets(_load_messages(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/markets",
    )


def warehouse_locales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each brand's current marketing text as one row per locale."""
    return replace_table(
        tables.locales(_load_messages(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/locales",
    )


def warehouse_assets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List every logo and gallery asset that brands have used, and whether it is still in use."""
    return replace_table(
        tables.assets(_load_messages(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/assets",
    )


def warehouse_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each brand's current segments, fit types and certifications to one table for faceted search."""
    return replace_table(
        tables.tags(_load_messages(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/tags",
    )


def warehouse_evolving_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the topic into a table whose inferred schema evolves as producers add fields."""
    table = EvolvingTable(spark, f"{resolve_output_folder(spark, output)}/events")
    table.load(_load_messages(spark, data_dir))
    return table.read()


def upsert_brands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each brand's latest event into the brand table, ignoring older events."""
    registry, messages = load_tables(
        spark, data_dir, "brand_registry", "inbound_messages"
    )
    return brand_table.upsert_brands(
        registry, messages, resolve_output_folder(spark, output)
    )
