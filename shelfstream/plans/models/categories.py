"""Brand category prediction with cross-fitted naive Bayes.

The model is stored as two count tables, so it scales to any number of categories and terms. Each fold is scored
using the counts from all other folds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import lower_locale_independent
from shelfstream.operators.groups import lookup_join, salted_join
from shelfstream.sources.scratch import materialize

FEATURE_FIELDS = [
    "segments",
    "localization",
    "tax_category",
    "standard_fit_types",
    "supports_made_to_measure",
    "supports_alterations",
]
NUM_FOLDS = 5

# Decimal sums do not depend on summation order, which keeps results deterministic.
EXACT_DECIMAL_TYPE = "decimal(28, 12)"


def _terms() -> Column:
    def add_prefix(prefix: str, values: Column) -> Column:
        return F.coalesce(
            F.transform(values, lambda value: F.concat(F.lit(f"{prefix}:"), value)),
            F.array(),
        )

    taglines = F.array_join(F.map_values("localization")["tagline"], " ")
    flags = [
        F.when(F.col(name), name)
        for name in ("supports_made_to_measure", "supports_alterations")
    ]
    terms = F.concat(
        add_prefix("segment", F.col("segments")),
        add_prefix(
            "word",
            F.regexp_extract_all(
                lower_locale_independent(taglines), F.lit(r"[\p{L}\p{M}]+"), 0
            ),
        ),
        add_prefix("tax", F.array("tax_category")),
        add_prefix("fit", F.col("standard_fit_types")),
        F.array(*flags),
    )
    return F.array_distinct(F.array_compact(terms))


def _out_of_fold_totals(counts: DataFrame, *keys: str) -> DataFrame:
    """For each fold and key, sum the remaining columns over all other folds."""
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold")
    )
    totals = [
        F.sum(name).alias(name)
        for name in counts.columns
        if name not in ("fold", *keys)
    ]
    return (
        counts.withColumn("fold", F.explode(other_folds))
        .groupBy("fold", *keys)
        .agg(*totals)
    )


def _base_score() -> Column:
    """Return a category's log score for a profile with `length` terms, none of which occur in that category."""
    return F.log("brands") - F.col("length") * F.log("smoothed_uses")


def _best_score_and_normalizer(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Return the top score with its category (`best`) and the softmax normalizer (`mass`) per key.

    The normalizer is the sum of the odds relative to the top score, weighted by `share`.
    """
    best = scores.groupBy(*keys).agg(F.max(F.struct("score", "category")).alias("best"))
    odds = F.exp(F.col("score") - F.col("best.score")) * F.col("share")
    return (
        scores.join(best, keys)
        .groupBy(*keys, "best")
        .agg(F.sum(odds.cast(EXACT_DECIMAL_TYPE)).cast("double").alias("mass"))
    )


def _predict_profiles(brands: DataFrame) -> DataFrame:
    """Return the most likely category and its probability for each `profile`, using add-one smoothing.

    A profile is joined only to categories that share a term with it. The base scores of all categories depend only
    on the profile's fold and term count, so they are aggregated once per such pair.
    """
    labelled = brands.withColumnRenamed("brand_category", "category").filter(
        F.col("category").isNotNull()
    )
    term = F.explode("terms").alias("term")
    # Add one for out-of-vocabulary terms.
    vocabulary_size = brands.select(term).distinct().count() + 1
    category_counts = labelled.groupBy("fold", "category").agg(
        F.count("*").alias("brands"), F.sum(F.size("terms")).alias("uses")
    )
    category_counts = _out_of_fold_totals(category_counts, "category").withColumn(
        "smoothed_uses", F.col("uses") + vocabulary_size
    )
    term_counts = (
        labelled.select("fold", "category", term)
        .groupBy("fold", "category", "term")
        .count()
    )
    profiles = brands.dropDuplicates(["profile"]).withColumn("length", F.size("terms"))

    lengths = profiles.groupBy("fold").agg(F.collect_set("length").alias("lengths"))
    by_length = lookup_join(
        category_counts, lengths, ["fold"], spread_by="category"
    ).withColumn("length", F.explode("lengths"))
    priors = _best_score_and_normalizer(
        by_length.withColumns({"score": _base_score(), "share": F.lit(1)}),
        ["fold", "length"],
    )

    profile_terms = profiles.select("profile", "fold", "length", term)
    evidence = (
        salted_join(
            profile_terms,
            _out_of_fold_totals(term_counts, "category", "term"),
            ["fold", "term"],
            spread_by="profile",
        )
        .groupBy("profile", "fold", "length", "category")
        .agg(
            F.sum(F.log1p("count").cast(EXACT_DECIMAL_TYPE))
            .cast("double")
            .alias("evidence")
        )
    )
    # The priors already include these categories, so add only the increase in odds to avoid double counting.
    score_columns = [
        (_base_score() + F.col("evidence")).alias("score"),
        (-F.expm1(-F.col("evidence"))).alias("share"),
    ]
    evidence_with_counts = lookup_join(
        evidence, category_counts, ["fold", "category"], spread_by="profile"
    )
    scores = materialize(
        evidence_with_counts.select("profile", "category", *score_columns)
    )

    profile_priors = lookup_join(
        profiles.select("profile", "fold", "length"),
        priors,
        ["fold", "length"],
        spread_by="profile",
    )
    partial_scores = _best_score_and_normalizer(scores, ["profile"]).unionByName(
        profile_priors.drop("fold", "length")
    )
    final_scores = _best_score_and_normalizer(
        partial_scores.select("profile", "best.*", F.col("mass").alias("share")),
        ["profile"],
    )
    confidence = F.least(1 / F.col("mass"), F.lit(1.0)).alias("confidence")
    return final_scores.select(
        "profile", F.col("best.category").alias("predicted_category"), confidence
    )


def predict_categories(brands: DataFrame) -> DataFrame:
    """Return an out-of-fold category prediction for each brand.

    Brands with the same fold and terms are scored once. The prediction is null if no other fold contains a labelled
    brand.
    """
    fold = F.pmod(F.xxhash64("brand_id"), F.lit(NUM_FOLDS)).cast("int")
    features = brands.select(
        "brand_id",
        "brand_category",
        fold.alias("fold"),
        F.sort_array(_terms()).alias("terms"),
    )
    features = materialize(
        features.withColumn(
            "profile", F.sha2(F.to_json(F.struct("fold", "terms")), 256)
        )
    )
    predictions = lookup_join(
        features,
        _predict_profiles(features),
        ["profile"],
        spread_by="brand_id",
        how="left",
    )
    return predictions.select(
        "brand_id", "brand_category", "predicted_category", "confidence"
    )
