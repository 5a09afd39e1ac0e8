"""Substring deduplication: remove passages that occur in an earlier document, using prefix-partitioned suffix trees.

1. One pass lists the suffix at each anchor (see `suffix_trees`), keyed by its prefix hashes. A stem that occurs in
   only one document cannot produce a duplicate, so its branch is never built.
2. The remaining suffixes are keyed by their shortest sufficiently rare prefix, and the prefixes are hash-partitioned
   into shards that fit in task memory. If even a full stem is too frequent, its suffixes are salted into parts.
3. Each shard receives the words of its suffixes, builds its subtrees, and finds duplicates at their deep nodes. Words
   are compared exactly. Only matches across the parts of a salted stem rely on hashes, of the stem and of the window.
4. Each document's duplicate spans are merged into maximal passages, which are then removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    slice_by_size,
    reduce_lists,
    to_lists,
    sum_lists,
)
from shelfstream.llm.identity import deduplicate_by_id
from shelfstream.llm.packed import group_by_shard, shard_count
from shelfstream.llm.runtime import stage_table, select_texts
from shelfstream.llm.suffix_trees import (
    NO_WINDOW,
    min_rank_per_window,
    find_anchors,
    prefix_lengths,
)
from shelfstream.llm.words import MAX_CHUNK_BYTES, Spans, chunk_batches, split_words
from shelfstream.operators.groups import lookup_join, salted_join
from shelfstream.operators.key_filters import KeyFilter
from shelfstream.sources.scratch import working_folder

# Target number of suffix words per shard. A single prefix may fill at most 1 / PREFIXES_PER_GROUP of a shard.
GROUP_WORDS = 1_000_000
PREFIXES_PER_GROUP = 4

_PASSAGE_SCHEMA = (
    "shard INT, doc_id LONG, place INT, before INT, split_stem LONG, text STRING"
)
_MATCH_SCHEMA = "doc_id LONG, start LONG, end LONG, split_stem LONG, label LONG"
_RESULT_SCHEMA = "doc_id LONG, text STRING, n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>"


def _prefix_columns(window: int) -> list[str]:
    """Return hash column names for prefixes shorter than a stem. These only select a shard, so 32 bits suffice."""
    return [f"prefix_{length}" for length in prefix_lengths(window)[:-1]]


def _list_suffixes(texts: DataFrame, window: int) -> DataFrame:
    int_columns = ["place", "first", "last", *_prefix_columns(window)]

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = split_words(batch["text"])
            doc_idx, *positions, (*prefixes, stem) = find_anchors(
                words.hashes(), words.offsets, window
            )
            columns = {
                name: values.astype(np.int32)
                for name, values in zip(int_columns, [*positions, *prefixes])
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "stem": stem.view(np.int64),
                    **columns,
                }
            )

    return texts.mapInArrow(
        scan_partition,
        ", ".join(["doc_id LONG, stem LONG", *[f"{c} INT" for c in int_columns]]),
    )


def _find_shared_stems(suffixes: DataFrame, window: int) -> DataFrame:
    aggregates = [
        F.count("*").alias("n_suffixes"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    ]
    return (
        suffixes.groupBy("stem", *_prefix_columns(window))
        .agg(*aggregates)
        .filter("is_shared")
    )


def choose_prefixes(stems: DataFrame, window: int, capacity: int) -> DataFrame:
    """Return each stem's shortest `prefix` with at most `capacity` suffixes, and its salt bucket count (`parts`)."""
    hashes = F.array(*_prefix_columns(window), "stem")
    prefixes = stems.select(
        "stem", "n_suffixes", F.posexplode(hashes).alias("level", "prefix")
    )
    sizes = prefixes.groupBy("level", "prefix").agg(F.sum("n_suffixes").alias("size"))
    flagged = lookup_join(
        prefixes,
        sizes.filter(F.col("size") > capacity),
        ["level", "prefix"],
        "stem",
        "left",
    )
    shortest = F.min_by("prefix", F.when(F.col("size").isNull(), F.col("level")))
    return flagged.groupBy("stem").agg(
        F.coalesce(shortest, F.col("stem")).alias("prefix"),
        F.ceil(F.max("n_suffixes") / capacity).alias("parts"),
    )


def _collect_per_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect rows into one list per document. List size is bounded by the document's word count."""
    return df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*df.drop("doc_id").columns)).alias(output_col)
    )


def _entries(lists: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten lists of structs, returning the parent row indices and the entries."""
    parent_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return parent_indices, pa.RecordBatch.from_struct_array(lists.flatten())


def _extract_passages(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text covered by the windows of each candidate suffix."""
    for batch in chunk_batches(batches):
        words, (doc_idx, candidates) = split_words(batch["text"]), _entries(
            batch["wanted"]
        )
        anchors, first, last = (
            candidates[name].to_numpy() for name in ("place", "first", "last")
        )
        doc_offsets, data = words.offsets[doc_idx], words.data.tobytes()
        starts, ends = (
            words.starts[doc_offsets + first],
            words.ends[doc_offsets + last + window - 1],
        )
        columns = {
            "shard": candidates["shard"],
            "doc_id": batch["doc_id"].take(doc_idx),
            "place": anchors,
        }
        metadata = pa.record_batch(
            {
                **columns,
                "before": anchors - first,
                "split_stem": candidates["split_stem"],
            }
        )
        for rows in slice_by_size(ends - starts, 8 * MAX_CHUNK_BYTES):
            passages = [
                data[start:end]
                for start, end in zip(starts[rows].tolist(), ends[rows].tolist())
            ]
            yield metadata[rows].append_column(
                "text", pa.array(passages, pa.binary()).view(pa.string())
            )


def _window_labels(words: Spans, starts: np.ndarray, window: int) -> np.ndarray:
    window_hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        word_hashes = words.hashes()
        for offset in range(window):
            window_hashes = mix64(
                window_hashes * GOLDEN_GAMMA + word_hashes[starts + offset]
            )
    return window_hashes.view(np.int64)


def _search_group(passages: pa.Table, window: int) -> pa.Table:
    """Return a shard's duplicate spans, plus hashed windows that may occur earlier in another part of a salted stem."""
    words = split_words(passages["text"].combine_chunks())
    anchors, n_before = (
        passages[name].to_numpy().astype(np.int64) for name in ("place", "before")
    )
    doc_ids, ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    min_ranks = min_rank_per_window(symbols, words.offsets, n_before, ranks, window)

    # All windows of an anchor contain its stem, so the duplicate ones overlap and merge into one span.
    is_duplicate = (min_ranks != NO_WINDOW) & (min_ranks < ranks[:, None])
    rows, lookbacks = np.nonzero(is_duplicate)
    duplicate_rows, offsets = np.unique(rows, return_index=True)
    spans = {
        "doc_id": doc_ids[ranks[duplicate_rows]],
        "start": anchors[duplicate_rows] - np.maximum.reduceat(lookbacks, offsets),
        "end": anchors[duplicate_rows] - lookbacks[offsets] + window,
    }
    is_salted = passages["split_stem"].is_valid().to_numpy()
    rows, lookbacks = np.nonzero((min_ranks == ranks[:, None]) & is_salted[:, None])
    unresolved = {
        "doc_id": doc_ids[ranks[rows]],
        "start": anchors[rows] - lookbacks,
        "end": anchors[rows] - lookbacks + window,
        "split_stem": passages["split_stem"].take(rows),
        "label": _window_labels(
            words, words.offsets[rows] + n_before[rows] - lookbacks, window
        ),
    }
    return pa.concat_tables(
        [pa.table(spans), pa.table(unresolved)], promote_options="default"
    )


def _merge_split_stems(findings: DataFrame) -> DataFrame:
    """Merge results across the parts of salted stems. Windows are duplicates in all but their earliest document."""
    keys = ["split_stem", "label"]
    columns = ["doc_id", "start", "end"]
    unresolved = findings.filter(F.col("label").isNotNull())
    bounds = unresolved.groupBy(*keys).agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
    )
    matched = salted_join(
        unresolved,
        bounds.filter("first_doc_id < last_doc_id"),
        keys,
        spread_by="doc_id",
    )
    resolved = findings.filter(F.col("label").isNull())
    return resolved.select(columns).union(
        matched.filter("first_doc_id < doc_id").select(columns)
    )


def _find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Find word spans that occur in an earlier document, with one row per affected document. Spans may overlap."""
    spark = texts.sparkSession
    with working_folder(spark) as folder:
        suffixes = stage_table(_list_suffixes(texts, window), folder)
        stems = stage_table(_find_shared_stems(suffixes, window), folder)
        n_suffixes = stems.select(F.sum("n_suffixes")).first()[0] or 0
        n_shards = shard_count(spark, n_suffixes * window, GROUP_WORDS)
        prefixes = choose_prefixes(
            stems, window, max(n_suffixes // (n_shards * PREFIXES_PER_GROUP), 2)
        )
        salt = F.pmod(F.xxhash64("doc_id", "place"), F.col("parts"))
        sharded = salted_join(
            KeyFilter(stems, ["stem"]).passing(suffixes), prefixes, ["stem"], "doc_id"
        ).select(
            "doc_id",
            "place",
            "first",
            "last",
            F.pmod(F.xxhash64("prefix", salt), F.lit(n_shards))
            .cast("int")
            .alias("shard"),
            F.when(F.col("parts") > 1, F.col("stem")).alias("split_stem"),
        )
        candidates = stage_table(_collect_per_document(sharded, "wanted"), folder)
        candidate_docs = (
            KeyFilter(candidates, ["doc_id"]).passing(texts).join(candidates, "doc_id")
        )
        passages = candidate_docs.mapInArrow(
            partial(_extract_passages, window), _PASSAGE_SCHEMA
        )
        matches = group_by_shard(passages, n_shards).applyInArrow(
            lambda t: _search_group(t, window), _MATCH_SCHEMA
        )
        return stage_table(
            _collect_per_document(
                _merge_split_stems(stage_table(matches, folder)), "repeats"
            )
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words, (doc_idx, spans) = split_words(batch["text"]), _entries(batch["repeats"])
        doc_offsets = words.offsets
        order = np.argsort(doc_offsets[doc_idx] + spans["start"].to_numpy())
        doc_idx = doc_idx[order]
        starts, ends = (
            doc_offsets[doc_idx] + spans[name].to_numpy()[order]
            for name in ("start", "end")
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > np.maximum.accumulate(ends)[:-1]) | (
            doc_idx[1:] != doc_idx[:-1]
        )
        bounds = np.flatnonzero(is_boundary)
        doc_idx, starts, ends = (
            doc_idx[bounds[:-1]],
            starts[bounds[:-1]],
            reduce_lists(np.maximum, ends, bounds),
        )
        span_offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(batch)))

        line_feeds = words.text_offsets[1:] - 1
        next_starts = np.append(words.starts, len(words.data))[ends]
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[line_feeds] = False
        for start, end in zip(
            words.starts[starts].tolist(),
            np.minimum(next_starts, line_feeds[doc_idx]).tolist(),
        ):
            keep_mask[start:end] = False
        buffers = (
            sizes_to_offsets(sum_lists(keep_mask, words.text_offsets)).astype(np.int32),
            words.data[keep_mask],
        )
        removed = pa.record_batch(
            {"start": starts - doc_offsets[doc_idx], "end": ends - doc_offsets[doc_idx]}
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.StringArray.from_buffers(
                    len(batch), *map(pa.py_buffer, buffers)
                ),
                "n_words": np.diff(doc_offsets),
                "n_removed": sum_lists(ends - starts, span_offsets),
                "removed": to_lists(removed.to_struct_array(), span_offsets),
            }
        )


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Returns one row per document with `doc_id`, the remaining `text`, `n_words` and `n_removed`. `removed` lists the
    maximal removed passages as zero-based, end-exclusive word ranges. Whitespace after a passage is removed with it.
    Duplicates are detected on the original input, and repeats within a single document are kept.

    Null text is treated as empty, and texts are never truncated. Rows that share an id are deduplicated by keeping
    the greatest text. Rows with a null id are excluded from matching and returned intact. Other columns are ignored,
    and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = deduplicate_by_id(select_texts(docs))
    duplicate_spans = _find_repeats(
        texts.filter(F.col("doc_id").isNotNull()), min_words
    )
    id_filter = KeyFilter(duplicate_spans, ["doc_id"])
    joined = id_filter.passing(texts).join(duplicate_spans, "doc_id", "left")
    return joined.unionByName(
        id_filter.failing(texts), allowMissingColumns=True
    ).mapInArrow(_remove_spans, _RESULT_SCHEMA)
