"""Approximate corpus-wide token frequencies, stored in a fixed-size table that can be broadcast.

Similarity joins are exact under any token ordering, and fast when rare tokens come first. Hash collisions between
tokens therefore do not affect correctness.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.packed import pack, unpack
from shelfstream.llm.words import chunk_batches

NUM_COUNTERS = 1 << 22
LEVELS_PER_DOUBLING = 6

# Counters are tree-aggregated in this many stripes. Each task sums at most `_FAN_IN` partial counts of a stripe.
_NUM_STRIPES = 16
_FAN_IN = 256
_STRIPE_SCHEMA = "stripe LONG, origin LONG, counts BINARY"


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_COUNTERS - 1)


def _sum_stripes(copies: pa.Table) -> pa.Table:
    total = sum(unpack([blob], np.int64) for blob in copies["counts"])
    return copies.select(["stripe", "origin"])[:1].append_column(
        "counts", pa.array([pack(total)])
    )


def count_tokens(
    texts: DataFrame, tokenize: Callable[[pa.Array], np.ndarray]
) -> Broadcast:
    """Count the token hashes in the `text` column and broadcast a lookup table for `get_frequency_levels`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for chunk in chunk_batches(batches):
            np.add.at(counts, _counter_indices(tokenize(chunk["text"])), 1)
        for stripe, stripe_counts in enumerate(counts.reshape(_NUM_STRIPES, -1)):
            if stripe_counts.any():
                partition_id = TaskContext.get().partitionId()
                yield pa.record_batch(
                    {
                        "stripe": [stripe],
                        "origin": [partition_id],
                        "counts": [pack(stripe_counts)],
                    }
                )

    texts = texts.select("text")
    stripes = texts.mapInArrow(count_partition, _STRIPE_SCHEMA)
    num_partials = texts.rdd.getNumPartitions()
    while num_partials > 1:
        bucketed = stripes.withColumn("origin", F.floor(F.col("origin") / _FAN_IN))
        stripes = bucketed.groupBy("stripe", "origin").applyInArrow(
            _sum_stripes, _STRIPE_SCHEMA
        )
        num_partials = -(-num_partials // _FAN_IN)
    table = stripes.toArrow()
    counts = np.zeros((_NUM_STRIPES, NUM_COUNTERS // _NUM_STRIPES), np.float32)
    for stripe, blob in zip(table["stripe"].to_pylist(), table["counts"]):
        counts[stripe] += unpack([blob], np.int64)
    # The long tail of rare tokens fills all counters evenly, so only counts above that noise floor are informative.
    noise_floor = np.median(counts)
    excess = np.maximum(counts.ravel() - noise_floor - 4 * np.sqrt(noise_floor), 1)
    levels = np.minimum(LEVELS_PER_DOUBLING * np.log2(excess), 255).astype(np.uint8)
    return texts.sparkSession.sparkContext.broadcast(levels)


def get_frequency_levels(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each token's log-scale frequency level (0 to 255). Doubling a count adds `LEVELS_PER_DOUBLING`."""
    return table[_counter_indices(hashes)]
