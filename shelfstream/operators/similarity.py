"""Exact similarity self-join for strings within edit distance 2.

Candidates are joined on signatures that cover all but a small part of each string, so a common word alone does
not produce a match. When many long strings share a signature, the search recurses on the excluded substrings.
Hot signatures of short strings are salted into tiles, so that no single task generates all their pairs.
"""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.groups import Lookup
from shelfstream.session import get_shuffle_partitions
from shelfstream.sources.scratch import materialize

MAX_EDITS = 2

# The number of deletion signatures is quadratic in string length, so longer strings use block signatures instead.
SHORT_TEXT_LENGTH = 32
NUM_BLOCKS = 12

# Strings that share a block signature are compared pairwise up to this group size.
HOT_SIGNATURE_THRESHOLD = 16

# Approximate number of short strings on each side of a tile, and the 1-in-N sampling rate for detecting hot
# signatures. Sampling only affects how pairs are partitioned, never which pairs are found.
TILE_TEXTS = 1_024
MEASURE_ONE_IN = 32

# Possible length changes of two edited blocks, given that the string as a whole did not get shorter.
BLOCK_GROWTH = [(0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2)]


def _remove_spans(
    first: Column, first_end: Column, second: Column, second_end: Column
) -> Column:
    """Remove two spans, given as zero-based offsets, from the `text` column."""
    text = F.col("text")
    between = F.substr(text, first_end + 1, second - first_end)
    return F.concat(F.left(text, first), between, F.substr(text, second_end + 1))


def _pairs_literal(pairs: Iterable[tuple[int, int]]) -> Column:
    return F.expr("array(" + ", ".join(f"array({a}, {b})" for a, b in pairs) + ")")


def _deletion_signatures(segments: DataFrame) -> DataFrame:
    """Hash every variant of each short string with up to two characters deleted."""
    length = F.length("text")
    i = F.col("i")
    j = F.col("j")

    def is_run_start(offset: Column) -> Column:
        return (offset == 0) | (
            F.substr("text", offset + 1, F.lit(1)) != F.substr("text", offset, F.lit(1))
        )

    # Offsets past the end delete nothing. In a run of repeated characters, only the leading ones need deleting.
    return (
        segments.filter(length <= SHORT_TEXT_LENGTH + MAX_EDITS)
        .withColumn("i", F.explode(F.sequence(F.lit(0), length)))
        .filter(is_run_start(i))
        .withColumn("j", F.explode(F.sequence(i + 1, F.greatest(length, i + 1))))
        .filter((j == i + 1) | is_run_start(j))
        .select(
            "whole",
            F.xxhash64("context", _remove_spans(i, i + 1, j, j + 1)).alias("signature"),
        )
    )


def _block_signatures(
    segments: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each long string with two blocks excluded (`left_out`). Block boundaries follow a pair's shorter string."""
    exploded = (
        segments.filter(F.length("text") > SHORT_TEXT_LENGTH)
        .withColumn(
            "blocks", F.explode(_pairs_literal(combinations(range(NUM_BLOCKS), 2)))
        )
        .withColumn("growth", F.explode(_pairs_literal(length_deltas)))
    )
    i, j = F.col("blocks")[0], F.col("blocks")[1]
    first_delta = F.col("growth")[0]
    total_delta = F.col("growth")[0] + F.col("growth")[1]
    base_length = F.length("text") - total_delta

    def offset(block: Column) -> Column:
        return F.floor(block * base_length / NUM_BLOCKS).cast("int")

    spans = [
        (offset(i), offset(i + 1) + first_delta),
        (offset(j) + first_delta, offset(j + 1) + total_delta),
    ]
    signature = F.xxhash64(
        "context", base_length, "blocks", _remove_spans(*spans[0], *spans[1])
    )
    excluded_text = F.concat(
        *[F.substr("text", start + 1, end - start) for start, end in spans]
    )
    return exploded.select(
        "whole", signature.alias("signature"), excluded_text.alias("left_out")
    )


def _meetings(signed: DataFrame, others: DataFrame) -> DataFrame:
    """Join on signature with a sort-merge hint, as Spark underestimates the exploded size and might broadcast."""
    others = others.select("signature", F.col("whole").alias("other"))
    return signed.join(others.hint("merge"), "signature").select("whole", "other")


def _short_text_candidates(segments: DataFrame) -> DataFrame:
    """Pair short strings that share a signature. Hot signatures are salted into buckets, one tile per bucket pair."""
    signatures = _deletion_signatures(segments)
    sample = segments.filter(F.xxhash64("whole") % MEASURE_ONE_IN == 0)
    bucket_estimate = F.ceil(F.count("*") * MEASURE_ONE_IN / TILE_TEXTS).alias("lots")
    hot_keys = Lookup(
        _deletion_signatures(sample)
        .groupBy("signature")
        .agg(bucket_estimate)
        .filter("lots > 1"),
        ["signature"],
    )
    if hot_keys.table.isEmpty():
        return _meetings(signatures, signatures)
    num_buckets = F.coalesce("lots", F.lit(1))
    salted = hot_keys.join(signatures, "whole", "left").withColumns(
        {
            "own": F.pmod(F.xxhash64("signature", "whole"), num_buckets),
            "met": F.explode(F.sequence(F.lit(0), num_buckets - 1)),
        }
    )
    tile_keys = F.xxhash64("signature", "own", "met"), F.xxhash64(
        "signature", "met", "own"
    )
    return _meetings(
        *[salted.select("whole", tile_key.alias("signature")) for tile_key in tile_keys]
    )


def _candidate_pairs(segments: DataFrame) -> DataFrame:
    """Return a superset of the (`whole`, `other`) pairs with the same `context` and `text` within `MAX_EDITS`."""
    # Small inputs are still compute-heavy, so set the partition count explicitly rather than by data size.
    segments = materialize(
        segments.repartition(
            get_shuffle_partitions(segments.sparkSession),
            F.xxhash64("whole", "context"),
        )
    )
    short_pairs = _short_text_candidates(segments).filter(
        F.col("whole") < F.col("other")
    )
    if segments.filter(F.length("text") > SHORT_TEXT_LENGTH).isEmpty():
        return short_pairs
    all_signatures = _block_signatures(segments, BLOCK_GROWTH)
    base_signatures = _block_signatures(segments, [(0, 0)])
    hot_keys = Lookup(
        all_signatures.groupBy("signature")
        .count()
        .filter(F.col("count") > HOT_SIGNATURE_THRESHOLD),
        ["signature"],
    )
    long_pairs = _meetings(
        *[
            hot_keys.join(df, "whole", "left_anti")
            for df in (base_signatures, all_signatures)
        ]
    )
    skewed = (
        hot_keys.join(all_signatures, "whole", "left_semi")
        .select("whole", "signature", "left_out")
        .distinct()
    )
    return short_pairs.union(long_pairs.filter(F.col("whole") != F.col("other"))).union(
        _candidate_pairs(skewed.toDF(*segments.columns))
    )


def find_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Generate candidate pairs (`whole`, `other`) from distinct `text` values for the edit distance check."""
    return _candidate_pairs(
        texts.select(
            F.col("text").alias("whole"),
            F.lit(0).cast("bigint").alias("context"),
            "text",
        )
    )


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return (`text`, `other`, `distance`) for every pair of distinct `text` values at edit distance 1 or 2."""
    return (
        find_candidate_pairs(texts)
        .select(
            F.least("whole", "other").alias("text"),
            F.greatest("whole", "other").alias("other"),
            F.levenshtein("whole", "other", MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )
