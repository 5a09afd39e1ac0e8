"""Remove lines that are near duplicates of an earlier line in the corpus, using an exact set-similarity join.

Lines with identical word sets are deduplicated first. The rest are joined on their rarest words in two passes, which
avoids materializing all pairs of a large group of similar lines:

1. each line is verified against its best candidate only, which resolves nearly all lines that have a match;
2. the unresolved lines are verified against all their candidates.

Lines that share a hot token are partitioned into blocks. The first pass searches within a block, the second across all.
If only a few of those lines can be the shorter of a pair, as with templated text, only they are replicated to all blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.llm import line_filters as filters
from shelfstream.llm.arrays import (
    from_lists,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
    sort_and_deduplicate_lists,
    to_lists,
)
from shelfstream.llm.frequencies import get_frequency_levels, count_tokens
from shelfstream.llm.identity import deduplicate_by_id
from shelfstream.llm.packed import (
    PACKED_SCHEMA,
    group_by_shard,
    partition_records,
    make_records,
    shard_count,
    unpack,
)
from shelfstream.llm.runtime import stage_table, select_texts
from shelfstream.llm.shingles import as_fraction
from shelfstream.llm.words import WORD_PATTERN, chunk_batches, split_lines, split_words
from shelfstream.operators.groups import broadcast_if_small, salted_join
from shelfstream.operators.key_filters import prefiltered_join

BLOCK_LINES = 2_048

# Maximum number of tokens to split into blocks. A hot token must hold over 1 / _MAX_HOT_TOKENS of all postings.
_MAX_HOT_TOKENS = 1 << 20
_POSTINGS_PER_SHARD = 1_000_000

_LINE_KEY = ["doc_id", "line"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line"]
_LINE_SCHEMA = "doc_id LONG, line INT, sum_1 LONG, sum_2 LONG, size INT, prefix ARRAY<INT>, bitmap ARRAY<LONG>"
_CANDIDATE_SCHEMA = (
    "doc_id LONG, line INT, earlier_doc_id LONG, earlier_line INT, distance LONG"
)


def _compute_line_signatures(
    batch: pa.RecordBatch, frequency_levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Return one `_LINE_SCHEMA` row per line that contains a word. The two sums form a 128-bit digest of its word set."""
    words = split_words(batch["text"], lower=True)
    lines, hashes = words.lines(), words.hashes()
    word_offsets = words.offsets_in(lines)
    nonempty = np.flatnonzero(np.diff(word_offsets))
    frequency_keys = (
        get_frequency_levels(frequency_levels, hashes).astype(np.uint64) << 56
        | hashes >> 8
    )
    tokens, offsets = sort_and_deduplicate_lists(
        frequency_keys, np.append(word_offsets[nonempty], len(hashes))
    )
    tokens = mix64(tokens)
    sizes = np.diff(offsets)
    doc_indices = offsets_to_parent_indices(lines.offsets)[nonempty]
    prefix_lengths = filters.probe_prefix_lengths(sizes, threshold)
    bitmaps, bitmap_offsets = filters.build_bitmaps(tokens, offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "line": (nonempty - lines.offsets[doc_indices]).astype(np.int32),
            "sum_1": reduce_lists(np.add, tokens, offsets).view(np.int64),
            "sum_2": reduce_lists(np.add, mix64(tokens), offsets).view(np.int64),
            "size": sizes.astype(np.int32),
            "prefix": to_lists(
                (tokens[concat_ranges(offsets[:-1], prefix_lengths)] >> 32).astype(
                    np.int32
                ),
                sizes_to_offsets(prefix_lengths),
            ),
            "bitmap": to_lists(bitmaps.view(np.int64), bitmap_offsets),
        }
    )


def _first_row_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the first row per key. Spark also applies the limit before the shuffle, so a task sends one row per key."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") == 1).drop("rank")


def _distinct_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate lines by word set, keeping the first occurrence."""
    frequency_levels = count_tokens(
        texts, lambda column: split_words(column, lower=True).hashes()
    )
    lines = texts.mapInArrow(
        lambda batches: (
            _compute_line_signatures(chunk, frequency_levels.value, threshold)
            for chunk in chunk_batches(batches)
        ),
        _LINE_SCHEMA,
    )
    return stage_table(
        _first_row_per_key(lines, ["sum_1", "sum_2"], _LINE_KEY).drop("sum_1", "sum_2")
    )


@dataclass(frozen=True)
class _CandidateSearch:
    """One candidate generation pass. The `open` column marks unresolved lines; `hot` comes from `_find_hot_tokens`."""

    threshold: Fraction
    shards: int
    hot: Broadcast
    exhaustive: bool

    def run(self, lines: DataFrame) -> DataFrame:
        def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from self._match(pa.Table.from_batches(batches))

        postings = lines.mapInArrow(
            lambda batches: (r for b in batches for r in self._post(b)),
            f"{PACKED_SCHEMA}, width LONG",
        )
        return group_by_shard(postings, self.shards, "width").applyInArrow(
            match_shard, _CANDIDATE_SCHEMA
        )

    def _post(self, lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit postings at every bitmap width a line may need, since pairs are compared at the shorter line's width."""
        doc_id, line, size = (
            lines[name].to_numpy() for name in ("doc_id", "line", "size")
        )
        is_unresolved = np.asarray(lines["open"])
        salts = (mix64(mix64(doc_id) + line.astype(np.uint64)) >> 1).view(np.int64)
        (tokens, offsets), (bitmaps, bitmap_offsets) = from_lists(
            lines["prefix"]
        ), from_lists(lines["bitmap"])
        hot_indices = self.hot.value.index.get_indexer(tokens)
        block_counts = np.append(self.hot.value["blocks"], 1)[hot_indices]
        few_indexed = np.append(self.hot.value["few_indexed"], False)[hot_indices]
        widths = np.diff(bitmap_offsets)
        min_widths = filters.bitmap_widths(
            filters.min_match_sizes(size, self.threshold)
        )
        for width in filters.BITMAP_WIDTHS:
            selected = np.flatnonzero((min_widths <= width) & (width <= widths))
            if not len(selected):
                continue
            lengths = np.diff(offsets)[selected]
            rows = np.repeat(np.arange(len(selected)), lengths)
            token_indices = concat_ranges(offsets[selected], lengths)
            index_ends = offsets[:-1] + filters.index_prefix_lengths(
                size, self.threshold
            ) * (widths == width)
            is_indexed = token_indices < index_ends[selected[rows]]
            needs_full_search = self.exhaustive & is_unresolved[selected[rows]]
            replicas = np.where(
                np.where(few_indexed[token_indices], is_indexed, needs_full_search),
                block_counts[token_indices],
                1,
            )
            rows = np.repeat(rows, replicas)
            token_indices = np.repeat(token_indices, replicas)
            block_shifts = concat_ranges(0, replicas)
            line_indices = selected[rows]
            salted_keys = mix64(
                (salts[line_indices] + block_shifts) % block_counts[token_indices] << 32
                ^ tokens[token_indices]
            )
            postings = make_records(
                filters.posting_dtype(width),
                token=salted_keys >> 32,
                doc_id=doc_id[line_indices],
                line=line[line_indices],
                size=size[line_indices],
                position=token_indices - offsets[line_indices],
                indexed=token_indices < index_ends[line_indices],
                asking=is_unresolved[line_indices],
                answering=(block_shifts == 0) | few_indexed[token_indices],
                bitmap=filters.fold_bitmaps(
                    bitmaps, bitmap_offsets[selected], widths[selected], width
                )[rows],
            )
            partitioned = partition_records(postings, salted_keys % self.shards)
            yield partitioned.append_column(
                "width", pa.array(np.full(len(partitioned), width))
            )

    def _match(self, shard: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield all candidate pairs one batch at a time if exhaustive, otherwise only each line's nearest candidate."""
        postings = unpack(
            shard["records"], filters.posting_dtype(shard["width"][0].as_py())
        )
        pair_batches = filters.iter_candidate_pairs(postings, self.threshold)
        for later, earlier, distance in (
            pair_batches
            if self.exhaustive
            else [_find_nearest_earlier(pair_batches, len(postings))]
        ):
            if len(later):
                key_columns = [
                    postings[name][side]
                    for side in (later, earlier)
                    for name in _LINE_KEY
                ]
                yield pa.record_batch(
                    [*key_columns, distance],
                    [*_LINE_KEY, *_EARLIER_LINE_KEY, "distance"],
                )


def _find_nearest_earlier(
    pair_batches: Iterable[tuple[np.ndarray, ...]], num_postings: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Map each paired posting to its nearest earlier candidate, or to itself with a null distance if it has none."""
    unmatched = np.iinfo(np.int64).max
    nearest = np.full(num_postings, unmatched)
    is_paired = np.zeros(num_postings, bool)
    for later, earlier, distance in pair_batches:
        np.minimum.at(nearest, later, distance << 32 | earlier)
        is_paired[later] = is_paired[earlier] = True
    later = np.flatnonzero(is_paired)
    is_unmatched = nearest[later] == unmatched
    return (
        later,
        np.where(is_unmatched, later, nearest[later] & 0xFFFFFFFF),
        pa.array(nearest[later] >> 32, mask=is_unmatched),
    )


def _find_hot_tokens(
    lines: DataFrame, threshold: Fraction, num_postings: int, block_lines: int
) -> Broadcast:
    """Broadcast a lookup table of frequent prefix tokens, with their number of `blocks` and a `few_indexed` flag."""

    def count_prefix_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = from_lists(batch["prefix"])
            codes, unique_tokens = pd.factorize(tokens)
            indexed = codes[
                concat_ranges(
                    offsets[:-1],
                    filters.index_prefix_lengths(batch["size"].to_numpy(), threshold),
                )
            ]
            counts = {
                "lines": np.bincount(codes),
                "indexed": np.bincount(indexed, minlength=len(unique_tokens)),
            }
            yield pa.record_batch({"token": unique_tokens, **counts}).filter(
                counts["lines"] > 1
            )

    hot_tokens = (
        lines.select("prefix", "size")
        .mapInArrow(count_prefix_tokens, "token INT, lines LONG, indexed LONG")
        .groupBy("token")
        .agg(
            F.sum("lines").alias("lines"),
            (F.sum("indexed") <= block_lines).alias("few_indexed"),
        )
        .where(F.col("lines") > max(block_lines, num_postings // _MAX_HOT_TOKENS))
        .select(
            "token", F.ceil(F.col("lines") / block_lines).alias("blocks"), "few_indexed"
        )
    )
    return lines.sparkSession.sparkContext.broadcast(
        hot_tokens.toArrow().to_pandas().set_index("token")
    )


def _find_partially_compared(lines: DataFrame, hot: Broadcast) -> DataFrame:
    """Return the keys of lines that the first pass compares with only some of the lines sharing a hot token."""

    def filter_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partitioned_tokens = hot.value.index[~hot.value["few_indexed"]]
        for batch in batches:
            tokens, offsets = from_lists(batch["prefix"])
            yield batch.select(_LINE_KEY).filter(
                reduce_lists(
                    np.logical_or, partitioned_tokens.get_indexer(tokens) >= 0, offsets
                )
            )

    line_keys = lines.select(*_LINE_KEY, "prefix").mapInArrow(
        filter_lines, "doc_id LONG, line INT"
    )
    return line_keys.limit(0) if hot.value["few_indexed"].all() else line_keys


def _get_line_tokens(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Return the distinct word hashes, as `words`, for each (`doc_id`, `line`) key in `places`."""

    def tokenize_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (line_numbers, offsets), lines = from_lists(batch["numbers"]), split_lines(
                batch["text"]
            )
            doc_indices = offsets_to_parent_indices(offsets)
            words = split_words(
                lines.strings().take(lines.offsets[doc_indices] + line_numbers),
                lower=True,
            )
            word_sets = to_lists(
                *sort_and_deduplicate_lists(
                    words.hashes().view(np.int64), words.offsets
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "line": line_numbers,
                    "words": word_sets,
                }
            )

    lines_by_doc = (
        places.distinct().groupBy("doc_id").agg(F.collect_list("line").alias("numbers"))
    )
    return stage_table(
        prefiltered_join(texts, lines_by_doc, ["doc_id"]).mapInArrow(
            tokenize_lines, "doc_id LONG, line INT, words ARRAY<LONG>"
        )
    )


def _verified(pairs: DataFrame, words: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later line's key for each pair whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.select(
        *_LINE_KEY, *_EARLIER_LINE_KEY, F.xxhash64(*_LINE_KEY).alias("lot")
    )
    joined = salted_join(
        pairs, words.toDF(*_EARLIER_LINE_KEY, "earlier_words"), _EARLIER_LINE_KEY, "lot"
    ).join(words, _LINE_KEY)
    overlap = F.size(F.array_intersect("words", "earlier_words"))
    total_size = F.size("words") + F.size("earlier_words")
    numerator, denominator = threshold.as_integer_ratio()
    return joined.where(
        overlap.cast("long") * (numerator + denominator)
        >= total_size.cast("long") * numerator
    ).select(_LINE_KEY)


def _find_lines_to_keep(
    texts: DataFrame, threshold: Fraction, block_lines: int
) -> DataFrame:
    """Return the keys of lines that contain a word and are not near duplicates of an earlier line."""
    lines = _distinct_lines(texts, threshold)
    expected_postings = int(
        lines.select(F.sum(1 + F.col("size") * float(1 - threshold))).first()[0] or 0
    )
    num_shards = shard_count(texts.sparkSession, expected_postings, _POSTINGS_PER_SHARD)
    hot_tokens = _find_hot_tokens(lines, threshold, expected_postings, block_lines)

    candidates = stage_table(
        _CandidateSearch(threshold, num_shards, hot_tokens, exhaustive=False).run(
            lines.withColumn("open", F.lit(True))
        )
    )
    words = _get_line_tokens(
        texts,
        candidates.select(_LINE_KEY).union(_find_partially_compared(lines, hot_tokens)),
    )
    nearest = stage_table(
        _first_row_per_key(
            candidates.where(F.col("distance").isNotNull()),
            _LINE_KEY,
            ["distance", *_EARLIER_LINE_KEY],
        )
    )
    resolved = stage_table(_verified(nearest, words, threshold))

    line_status = words.join(
        resolved.withColumn("settled", F.lit(True)), _LINE_KEY, "left"
    )
    second_pass_lines = prefiltered_join(
        lines,
        line_status.select(*_LINE_KEY, F.col("settled").isNull().alias("open")),
        _LINE_KEY,
    )
    second_pass_pairs = stage_table(
        _CandidateSearch(threshold, num_shards, hot_tokens, exhaustive=True)
        .run(second_pass_lines)
        .drop("distance")
        .distinct()
    )
    duplicates = broadcast_if_small(
        resolved.union(_verified(second_pass_pairs, words, threshold))
    )
    return lines.select(_LINE_KEY).join(duplicates, _LINE_KEY, "left_anti")


def dedupe_lines(
    docs: DataFrame, threshold: float = 0.8, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with an earlier line's.

    Lines are ordered by `doc_id` and then line number, and a line counts as earlier even if it is itself removed.
    Words are compared by hash after ASCII lowercasing. Returns `doc_id`, the remaining `text`, the original line count
    `n_lines`, and the zero-based line numbers in `removed_lines`.

    Lines without words are kept, and null text is treated as empty. Long lines are not truncated. Among rows with the
    same id, the greatest text is used. Rows with a null id cannot be ordered: they pass through unchanged and do not
    affect other rows. Empty input produces empty output.
    """
    texts = deduplicate_by_id(select_texts(docs))
    kept_lines = _find_lines_to_keep(
        texts.where(F.col("doc_id").isNotNull()), as_fraction(threshold), block_lines
    )
    kept_lines = broadcast_if_small(
        kept_lines.groupBy("doc_id").agg(F.collect_list("line").alias("kept"))
    )
    lines = F.col("lines")
    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    removal_candidates = F.array_except(line_numbers, F.coalesce("kept", F.array()))
    removed = F.filter(
        removal_candidates,
        lambda i: F.col("doc_id").isNotNull() & lines[i].rlike(WORD_PATTERN),
    )
    remaining = F.transform(
        F.array_except(line_numbers, "removed_lines"), lambda i: lines[i]
    )
    return (
        texts.join(kept_lines, "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("removed_lines", removed)
        .withColumns(
            {"text": F.array_join(remaining, "\n"), "n_lines": F.size("lines")}
        )
        .select("doc_id", "text", "n_lines", "removed_lines")
    )
