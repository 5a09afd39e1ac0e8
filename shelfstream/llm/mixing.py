"""Mix sources to target weights by balanced sampling of whole documents.

A source sampled at a rate of 1.4 contributes every document once, and a second time with probability 0.4. The cube
method balances that sample so that both the word count and the document count match their expected totals.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import cube
from shelfstream.llm.runtime import configure_session, stage_table
from shelfstream.llm.words import measure_texts, split_words
from shelfstream.operators.groups import lookup_join
from shelfstream.operators.key_filters import prefiltered_join
from shelfstream.operators.ordered import sum_before, with_running_aggregates

# One task runs the flight phase on a block of about this many documents, leaving at most `CARRYOVER_UNITS` undecided.
# For a source's final block, the flight phase runs until `LANDING_UNITS` remain.
BLOCK_UNITS = 2_000
CARRYOVER_UNITS = 50
LANDING_UNITS = 12

# The landing phase aims to be within this fraction of a source's target, and within one document of the expected count.
WORD_TOLERANCE = 0.001

_UNIT_SCHEMA = "doc_id LONG, row_key LONG, source_key LONG, size LONG, n_rows LONG, chance DOUBLE, blocks LONG, slack DOUBLE"


def _source_key() -> Column:
    return F.xxhash64(F.col("source").isNull(), "source")


def _row_key() -> Column:
    return F.xxhash64(
        F.col("doc_id").cast("long"), _source_key(), F.coalesce("text", F.lit(""))
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return one sampling unit per distinct `doc_id`, `source` and text, with its `size` in words and `n_rows`."""
    configure_session(docs.sparkSession)
    word_count = measure_texts(
        "text",
        lambda texts: {"words": np.diff(split_words(texts).offsets)},
        "words LONG",
    )["words"]
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        _row_key().alias("row_key"),
        word_count.alias("size"),
    )
    return stage_table(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )


def assign_cyclic_weights(units: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order and null last."""
    sources = units.select(
        F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "source"], rank=sum_before(F.lit(1))
    )
    weights = F.array(*[F.lit(float(weight)) for weight in pattern])
    return ranked.select(
        "source", weights[(F.col("rank") % len(pattern)).cast("int")].alias("weight")
    )


def compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute `source_size`, `n_units` and the `target` word count for each `source`.

    `budget` times the total word count is allocated by weight. Each source is capped at `max_epochs` times its own word
    count, and the excess is redistributed among the others. A source without a weight gets a target of 0.
    """
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    sources = stage_table(
        units.groupBy("source", _source_key().alias("source_key"))
        .agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
            F.count("*").alias("n_units"),
        )
        .join(source_weights, "source_key", "left")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, converged = 0.0, False
    while not converged:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_estimate = (
            sources.select(
                F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            or 0.0
        )
        words_per_weight, converged = (
            max(words_per_weight, next_estimate),
            next_estimate <= words_per_weight,
        )
    return sources.withColumn("target", F.least(weight * words_per_weight, cap)).drop(
        "weight"
    )


def _sample_block(block: pa.Table, seed: int) -> pa.Table:
    """Run the flight phase, then the landing phase on a source's final block. Similar-size documents are balanced first."""
    block = block.sort_by(
        [("size", "descending"), ("row_key", "ascending")]
    ).drop_columns("block")
    keys = block["row_key"].to_numpy().view(np.uint64)
    n_rows = block["n_rows"].to_numpy()
    rng = np.random.default_rng([seed, int(keys.sum()), len(keys)])
    balancing_vars = np.column_stack(
        [block["size"].to_numpy() * n_rows, n_rows]
    ).astype(np.float64)
    is_last = block["blocks"][0].as_py() == 1
    probs = cube.run_flight_phase(
        block["chance"].to_numpy(),
        balancing_vars,
        LANDING_UNITS if is_last else CARRYOVER_UNITS,
        rng,
    )
    if is_last:
        probs = cube.run_landing_phase(
            probs, balancing_vars, np.array([block["slack"][0].as_py(), 1.0]), rng
        )
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def _draw_balanced_sample(
    units: DataFrame, max_blocks: int, block_units: int, seed: int
) -> DataFrame:
    """Resolve each inclusion probability (`chance`) to 0 or 1, regrouping undecided units into fewer blocks each pass."""
    blocked = units.withColumn("block", F.pmod("row_key", "blocks"))
    sampled = blocked.groupBy("source_key", "block").applyInArrow(
        lambda block: _sample_block(block, seed), _UNIT_SCHEMA
    )
    if max_blocks <= 1:
        return sampled
    sampled = stage_table(sampled)
    is_undecided = ~F.col("chance").isin(0.0, 1.0)
    fan_in = max(2, block_units // CARRYOVER_UNITS)
    undecided = sampled.filter(is_undecided).withColumn(
        "blocks", F.ceil(F.col("blocks") / fan_in)
    )
    return sampled.filter(~is_undecided).unionByName(
        _draw_balanced_sample(undecided, -(-max_blocks // fan_in), block_units, seed)
    )


def plan_mix(
    units: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix. `units` comes from `measure_documents`.

    Returns `doc_id`, `size`, `source_size`, the source's `target`, `taken` (words, including repeats), `copies` and the
    `row_key` that `apply_mix` joins on. No text is shuffled, large sources are distributed across many tasks, and the
    result is deterministic for the same rows and seed.

    Null sources and null ids are treated as ordinary values. Null or empty text has size 0. Documents are never split,
    so a very long one can make its source miss the target by up to its size. Ties in size are broken by `row_key`.
    Rows with the same id, source and text form one unit: they share a sampling decision and an output row, and all
    count toward `taken`. Empty input produces empty output.
    """
    targets = compute_source_targets(units, weights, budget, max_epochs).select(
        "source_key",
        "source_size",
        "target",
        F.zeroifnull(F.try_divide("target", "source_size")).alias("rate"),
        F.ceil(F.col("n_units") / block_units).alias("blocks"),
    )
    keyed_units = units.select(
        "doc_id", "row_key", _source_key().alias("source_key"), "size", "n_rows"
    )
    sampling_input = lookup_join(
        keyed_units, targets, ["source_key"], spread_by="row_key"
    ).select(
        *keyed_units.columns,
        (F.col("rate") % 1).alias("chance"),
        "blocks",
        (F.col("target") * WORD_TOLERANCE).alias("slack"),
    )
    sampled = stage_table(
        _draw_balanced_sample(
            sampling_input,
            targets.select(F.max("blocks")).first()[0] or 1,
            block_units,
            seed,
        ).drop("blocks")
    )
    copies = (F.floor("rate") + F.col("chance")).cast("long")
    sampled_words = copies * F.col("size") * F.col("n_rows")
    return lookup_join(sampled, targets, ["source_key"], spread_by="row_key").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        copies.alias("copies"),
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document row according to the plan's `copies`, preserving all columns."""
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "row_key").alias(
        "key"
    )
    copy_counts = plan.filter(F.col("copies") > 0).select(join_key, "copies")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", _row_key().alias("row_key")
    ).select("row", join_key)
    repeated = prefiltered_join(keyed_docs, copy_counts, ["key"]).select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return repeated.select("row.*")
