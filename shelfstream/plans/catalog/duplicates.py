"""Detection of potential duplicate brands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import has_content, lower_locale_independent
from shelfstream.operators.components import connected_components
from shelfstream.operators.events import current_brands, extract_events
from shelfstream.operators.groups import salted_join, with_salt
from shelfstream.operators.similarity import find_similar_texts
from shelfstream.sources.scratch import materialize, materialize_as_table

# Shorter names produce too many false positives at edit distance 2.
MIN_NAME_LENGTH = 6


def find_identity_groups(messages: DataFrame) -> DataFrame:
    """Assign each brand id to a group of ids connected by shared enterprise codes.

    The graph of brands and codes is bipartite, so a widely shared code adds one edge per brand, not per brand pair.
    """
    code = F.when(
        has_content(F.col("enterprise_brand_code")), F.col("enterprise_brand_code")
    )
    brand_node = F.concat(F.lit("b"), "brand_id")
    code_node = F.concat(F.lit("c"), code)
    edges = (
        extract_events(messages, "brand_id", "enterprise_brand_code")
        .filter(F.col("brand_id").isNotNull())
        .select(brand_node.alias("a"), F.coalesce(code_node, brand_node).alias("b"))
    )
    brand_id = F.when(F.col("node").startswith("b"), F.substr("node", F.lit(2)))
    nodes = materialize(
        connected_components(edges).select("component", brand_id.alias("brand_id"))
    )
    groups = nodes.groupBy("component").agg(
        F.min("brand_id").alias("group_id"),
        F.count("brand_id").alias("group_size"),
        F.count_if(F.col("brand_id").isNull()).alias("code_count"),
    )
    return salted_join(
        nodes.dropna(), groups, ["component"], spread_by="brand_id"
    ).drop("component")


def find_similar_names(messages: DataFrame) -> DataFrame:
    """Find all pairs of current brands whose names are within edit distance 2.

    An exact similarity join runs over the distinct names. Matches are then expanded to brand ids with salted
    joins, which spread the brands that share a common name across many tasks.
    """
    brand_names = (
        current_brands(messages, "display_name")
        .select(
            "brand_id",
            F.trim(lower_locale_independent(F.col("display_name"))).alias("text"),
        )
        .filter(F.length("text") >= MIN_NAME_LENGTH)
    )
    left = materialize_as_table(with_salt(brand_names, "brand_id"))
    right = left.toDF("other_id", "other", "other_salt")
    name_counts = left.groupBy("text").count()
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "text", F.col("text").alias("other"), F.lit(0).alias("distance")
    )
    return (
        find_similar_texts(name_counts.select("text"))
        .unionByName(exact_matches)
        .join(left.select("text", "salt").distinct(), "text")
        .join(right.select("other", "other_salt").distinct(), "other")
        .join(left, ["text", "salt"])
        .join(right, ["other", "other_salt"])
        .filter((F.col("distance") > 0) | (F.col("brand_id") < F.col("other_id")))
        .select(
            F.least("brand_id", "other_id").alias("brand_id_a"),
            F.greatest("brand_id", "other_id").alias("brand_id_b"),
            "distance",
        )
    )
