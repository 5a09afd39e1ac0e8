"""Schemas and loader for the corpus input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.llm.runtime import configure_session
from shelfstream.sources.readers import read_input, table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(
        configure_session(spark), table_path(data_dir, name), SCHEMAS[name]
    )
