"""Compute exact counts of a corpus's frequent phrases using count transducers.

A phrase's `key` is its language followed by its words, so a language-only key holds the total word count. Keys are
range partitioned using a sample to balance the ranges. Each task sorts the n-grams of a text shard and builds one
transducer per range. Each range's transducers are then unioned, summing their weights. A range boundary may fall inside
a common prefix, so a hot language, word or bigram is never confined to one task.

Unigrams and bigrams are counted first. Longer phrases are counted only if all of their bigrams may be frequent,
according to a fixed-size bitmap filter. The filter prunes less as it fills up, but it has no false negatives.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_lists,
)
from shelfstream.llm.count_automata import (
    Transducer,
    build,
    compose,
    to_final_weights,
    union,
)
from shelfstream.llm.packed import group_by_shard, shard_count
from shelfstream.llm.runtime import stage_table
from shelfstream.llm.sequences import (
    extract_windows,
    encode_symbols,
    row_keys,
    argsort_rows,
)
from shelfstream.llm.words import chunk_batches, split_at_delimiters, string_hashes
from shelfstream.operators.groups import Lookup

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

# Target bytes of input text per shard and per key range.
SHARD_BYTES = 4 << 20
RANGE_BYTES = 12 << 20
# Maximum ranges a task writes to. Beyond this, the shuffle runs in several stages, which keeps the transducers large.
FAN_OUT = 256

PAIR_TABLE_BITS = 1 << 27
PHRASES_PER_TASK = 200_000

_SAMPLED_TEXTS_PER_RANGE = 64
_SAMPLED_KEYS_PER_RANGE = 100
_SLICE_SCHEMA = "first_range LONG, transducer BINARY"
_COUNT_SCHEMA = "key ARRAY<STRING>, count LONG"

Key = list[str]
# Maps a batch of documents to its vocabulary and its n-gram keys, encoded as rows of symbols.
Reader = Callable[[pa.RecordBatch], tuple[pa.Array, np.ndarray]]


def _pair_bit_indices(
    vocabulary: pa.Array, symbols: Sequence[np.ndarray], num_bits: int
) -> np.ndarray:
    """Return the bitmap index of each bigram, given symbol columns for the language, first word and second word."""
    hashes = string_hashes(vocabulary)
    languages, first_words, second_words = (hashes[column - 1] for column in symbols)
    return mix64(
        (languages * GOLDEN_GAMMA + first_words) * GOLDEN_GAMMA + second_words
    ).view(np.int64) & (num_bits - 1)


def _read_ngrams(
    length: int, pairs: Broadcast | None, docs: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray]:
    """Extract the longest phrase of up to `length` words starting at each word.

    With the `pairs` filter, phrases break at rejected bigrams and only those of three or more words are returned.
    """
    words, is_boundary = split_at_delimiters(docs["text"], PHRASE_DELIMITERS)
    symbols, vocabulary = encode_symbols(
        pa.concat_arrays([docs["lang"].cast(pa.large_string()), words.strings()])
    )
    languages = symbols[offsets_to_parent_indices(words.offsets)]
    symbols = symbols[len(docs) :]
    if pairs is not None:
        bits = _pair_bit_indices(
            vocabulary,
            [languages[1:], symbols[:-1], symbols[1:]],
            64 * len(pairs.value),
        )
        is_boundary[1:] |= pairs.value[bits >> 6] >> (bits & 63) & 1 == 0
    offsets = np.append(np.flatnonzero(is_boundary), len(symbols))
    lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))
    starts = np.flatnonzero(lengths >= (1 if pairs is None else 3))
    return vocabulary, np.column_stack(
        [languages[starts], extract_windows(symbols, starts, lengths[starts], length)]
    )


def _decode_keys(vocabulary: pa.Array, rows: np.ndarray) -> pa.Array:
    words = vocabulary.take(rows[rows > 0] - 1).cast(pa.string())
    return to_lists(words, sizes_to_offsets(np.count_nonzero(rows, axis=1)))


def _encode_keys(
    keys: pa.Array, width: int, extra_words: Sequence[pa.Array] = ()
) -> tuple[pa.Array, np.ndarray, list]:
    """Return a shared vocabulary, the keys encoded as rows, and the symbols of each array in `extra_words`."""
    word_arrays = [keys.flatten().cast(pa.large_string()), *extra_words]
    symbols, vocabulary = encode_symbols(pa.concat_arrays(word_arrays))
    key_symbols, *extra_symbols = np.split(
        symbols, np.cumsum([len(words) for words in word_arrays])[:-1]
    )
    lengths = keys.value_lengths().to_numpy()
    return (
        vocabulary,
        extract_windows(key_symbols, sizes_to_offsets(lengths)[:-1], lengths, width),
        extra_symbols,
    )


def _key_array(keys: Sequence[Key]) -> pa.Array:
    return pa.array(keys, pa.list_(pa.string()))


def _compute_range_starts(keys: DataFrame, num_ranges: int) -> list[Key]:
    """Return the first key of each range. As with Spark's own sort bounds, the driver holds only one key per task."""
    min_keys = (
        keys.repartitionByRange(num_ranges, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.min("key").alias("key"))
    )
    return [[], *sorted(row.key for row in min_keys.collect())[1:]]


def _sample_keys(
    texts: DataFrame, reader: Reader, share: float, keys_per_byte: float
) -> DataFrame:
    """Sample keys from a fraction (`share`) of the texts. As in a transducer, keys are deduplicated per chunk."""

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in chunk_batches(batches):
            vocabulary, rows = reader(docs)
            unique_indices = np.sort(np.unique(row_keys(rows), return_index=True)[1])
            stride = max(
                1, len(unique_indices) // math.ceil(keys_per_byte * docs["text"].nbytes)
            )
            yield pa.record_batch(
                {
                    "key": _decode_keys(
                        vocabulary, rows[unique_indices[stride // 2 :: stride]]
                    )
                }
            )

    is_sampled = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < share * (
        1 << 40
    )
    return texts.filter(is_sampled).mapInArrow(sample_batches, "key ARRAY<STRING>")


def _build_range_transducers(
    vocabulary: pa.Array,
    rows: np.ndarray,
    weights: np.ndarray,
    range_starts: dict[int, Key],
) -> pa.RecordBatch:
    """Split sorted phrases by key range and build one transducer per non-empty range."""

    def decode_key(row: np.ndarray) -> Key:
        return [vocabulary[symbol - 1].as_py() for symbol in row.tolist() if symbol]

    def find_first_row(start_key: Key) -> int:
        return bisect_right(rows, False, key=lambda row: decode_key(row) >= start_key)

    row_bounds = zip(
        range_starts, pairwise([*map(find_first_row, range_starts.values()), len(rows)])
    )
    transducers = {
        range_id: build(rows[start:end], weights[start:end])
        for range_id, (start, end) in row_bounds
        if start < end
    }
    blobs = pa.array(
        [transducer.to_bytes(vocabulary) for transducer in transducers.values()],
        pa.binary(),
    )
    return pa.record_batch(
        {"first_range": pa.array(transducers, pa.int64()), "transducer": blobs}
    )


def _load_transducers(
    blobs: pa.ChunkedArray, keys: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, list[Transducer]]:
    """Deserialize transducers and encode them and `keys` with a shared vocabulary."""
    transducers, words = zip(*[Transducer.from_bytes(blob.as_py()) for blob in blobs])
    vocabulary, rows, symbols = _encode_keys(keys, width, words)
    return vocabulary, rows, list(map(Transducer.relabelled, transducers, symbols))


def _count_in_ranges(
    texts: DataFrame,
    reader: Reader,
    width: int,
    range_starts: list[Key],
    min_count: int,
) -> DataFrame:
    """Return counts of each range's frequent keys, plus partial counts of prefixes shared by adjacent ranges."""
    bounds = texts.sparkSession.sparkContext.broadcast(range_starts)
    num_ranges = len(range_starts)

    def get_range_starts(step: int, first_range: int) -> dict[int, Key]:
        return {
            i: bounds.value[i]
            for i in range(
                first_range, min(first_range + step * FAN_OUT, num_ranges), step
            )
        }

    def count_shards(
        step: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard in chunk_batches(batches, SHARD_BYTES):
            vocabulary, rows = reader(shard)
            ones = np.ones(len(rows), np.int64)
            yield _build_range_transducers(
                vocabulary,
                rows.take(argsort_rows(rows), axis=0),
                ones,
                get_range_starts(step, 0),
            )

    def make_splitter(step: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_split(group: pa.Table) -> pa.Table:
            vocabulary, _, transducers = _load_transducers(
                group["transducer"], _key_array([]), width
            )
            subranges = get_range_starts(step, group["first_range"][0].as_py())
            return pa.table(
                _build_range_transducers(
                    vocabulary, *to_final_weights(*union(transducers, width)), subranges
                )
            )

        return merge_and_split

    def merge_range(group: pa.Table) -> pa.Table:
        range_id = group["first_range"][0].as_py()
        vocabulary, boundary_keys, transducers = _load_transducers(
            group["transducer"],
            _key_array(bounds.value[range_id : range_id + 2]),
            width,
        )
        rows, counts = union(transducers, width, min_count, keep=boundary_keys)
        return pa.table({"key": _decode_keys(vocabulary, rows), "count": counts})

    step = 1
    while step * FAN_OUT < num_ranges:
        step *= FAN_OUT
    slices = texts.select("lang", "text").mapInArrow(
        partial(count_shards, step), _SLICE_SCHEMA
    )
    first_range = F.col("first_range")
    while step > 1:
        salt = F.pmod(
            F.xxhash64("transducer"), F.least(F.lit(step), num_ranges - first_range)
        )
        step //= FAN_OUT
        slices = group_by_shard(
            slices.withColumn("shard", first_range + salt), num_ranges
        ).applyInArrow(make_splitter(step), _SLICE_SCHEMA)
    return group_by_shard(
        slices.withColumn("shard", first_range), num_ranges
    ).applyInArrow(merge_range, _COUNT_SCHEMA)


def _broadcast_pair_table(pairs: DataFrame) -> Broadcast:
    def compute_bit_masks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary, rows, _ = _encode_keys(batch["key"], 3)
            bits = _pair_bit_indices(vocabulary, rows.T, PAIR_TABLE_BITS)
            yield pa.record_batch({"place": bits >> 6, "bits": 1 << (bits & 63)})

    masks = pairs.select("key").mapInArrow(compute_bit_masks, "place LONG, bits LONG")
    merged = masks.groupBy("place").agg(F.bit_or("bits")).toArrow()
    bitmap = np.zeros(PAIR_TABLE_BITS >> 6, np.int64)
    bitmap[merged[0].to_numpy()] = merged[1].to_numpy()
    return pairs.sparkSession.sparkContext.broadcast(bitmap)


def count_phrases(
    texts: DataFrame, min_count: int, max_words: int, folder: str
) -> DataFrame:
    """Return the `key` and `count` of every language and phrase that occurs at least `min_count` times.

    `texts` must have `doc_id` and valid, non-null `lang` and `text` columns. The result is staged in `folder`.
    """
    num_docs, total_bytes = texts.select(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    num_ranges = shard_count(texts.sparkSession, total_bytes, RANGE_BYTES)
    sample_fraction = min(1.0, _SAMPLED_TEXTS_PER_RANGE * num_ranges / max(num_docs, 1))
    keys_per_byte = (
        _SAMPLED_KEYS_PER_RANGE * num_ranges / max(sample_fraction * total_bytes, 1)
    )

    def count_ngrams(
        min_length: int, max_length: int, pairs: Broadcast | None = None
    ) -> DataFrame:
        reader = partial(_read_ngrams, max_length, pairs)
        range_starts = _compute_range_starts(
            stage_table(
                _sample_keys(texts, reader, sample_fraction, keys_per_byte), folder
            ),
            num_ranges,
        )
        counts = _count_in_ranges(
            texts, reader, max_length + 1, range_starts, min_count
        ).filter(F.size("key") > min_length)
        totals = counts.groupBy("key").agg(F.sum("count").alias("count"))
        return stage_table(totals.filter(F.col("count") >= min_count), folder)

    short_counts = count_ngrams(0, min(max_words, 2))
    return (
        short_counts
        if max_words <= 2
        else short_counts.union(
            count_ngrams(
                3,
                max_words,
                _broadcast_pair_table(short_counts.filter(F.size("key") == 3)),
            )
        )
    )


def look_up_counts(
    requests: DataFrame, counts: DataFrame, max_words: int, folder: str
) -> DataFrame:
    """Add the `count` for each request's `key`. Requests must be distinct, and every key must exist in `counts`.

    Each range of `counts` is compiled into a transducer and composed with an automaton of the requested keys.
    Ranges with many requests are replicated across tasks to reduce skew.
    """
    spark, width = counts.sparkSession, max_words + 1
    range_starts = _compute_range_starts(
        counts.select("key"), shard_count(spark, counts.count(), PHRASES_PER_TASK)
    )
    bounds = spark.sparkContext.broadcast(range_starts)

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds.value, key) - 1 for key in keys.to_pylist()],
            pa.int32(),
        )

    def compile_range(group: pa.Table) -> pa.Table:
        vocabulary, rows, _ = _encode_keys(group["key"].combine_chunks(), width)
        order = argsort_rows(rows)
        transducer = build(rows[order], group["count"].to_numpy()[order], np.maximum)
        return pa.table(
            {
                "shard": group["shard"][:1],
                "transducer": [transducer.to_bytes(vocabulary)],
            }
        )

    def look_up_range(request_group: pa.Table, compiled: pa.Table) -> pa.Table:
        _, rows, (transducer,) = _load_transducers(
            compiled["transducer"], request_group["key"].combine_chunks(), width
        )
        matched_rows, weights = compose(
            build(rows[argsort_rows(rows)], np.zeros(len(rows), np.int64)),
            transducer,
            width,
        )
        key_counts = weights[np.searchsorted(row_keys(matched_rows), row_keys(rows))]
        return request_group.drop_columns(["shard", "copy"]).append_column(
            "count", pa.array(key_counts)
        )

    sharded_counts = counts.withColumn("shard", get_range_id("key"))
    compiled = group_by_shard(sharded_counts, len(range_starts)).applyInArrow(
        compile_range, "shard INT, transducer BINARY"
    )
    sharded_requests = stage_table(
        requests.withColumn("shard", get_range_id("key")), folder
    )
    requests_per_task = min(
        PHRASES_PER_TASK, sharded_requests.count() // len(range_starts) + 1
    )
    replica_counts = Lookup(
        sharded_requests.groupBy("shard").agg(
            F.ceil(F.count("*") / requests_per_task).alias("copies")
        ),
        ["shard"],
    )
    salted = replica_counts.join(
        sharded_requests.withColumn("copy", F.xxhash64(*requests.columns)), "copy"
    )
    salted = salted.withColumn("copy", F.pmod("copy", "copies")).drop("copies")
    replica_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    replicated = compiled.join(replica_counts.table, "shard").select(
        "shard", "transducer", replica_ids.alias("copy")
    )
    schema = (
        sharded_requests.drop("shard")
        .withColumn("count", F.lit(None).cast("long"))
        .schema
    )
    return (
        salted.groupBy("shard", "copy")
        .cogroup(replicated.groupBy("shard", "copy"))
        .applyInArrow(look_up_range, schema)
    )
