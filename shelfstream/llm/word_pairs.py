"""Extract n-grams from a corpus and partition them across tasks.

N-grams are partitioned over a square grid by their last two tokens: the context determines the row and the word the
column. All occurrences of a pair therefore land in the same cell, while the pairs of a frequent word are spread over a
whole row and a whole column, which limits skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.arrays import GOLDEN_GAMMA, mix64
from shelfstream.llm.packed import shard_count
from shelfstream.llm.routes import Route
from shelfstream.llm.runtime import stage_table
from shelfstream.llm.words import chunk_batches, split_words
from shelfstream.sources.scratch import working_folder

# Code of the end-of-text token, also used as padding before a text's first token.
BOUNDARY = 0

# Sized for bigrams. Higher orders store more data per token, so their cells get fewer tokens.
TOKENS_PER_CELL = 2_200_000

# Maximum number of frequent words encoded by frequency rank, which compresses far better than a hash.
MAX_SHORT_CODES = 1 << 20
_IS_HASH = np.uint64(1 << 63)

# Token codes as a structured array or a dict of columns, keyed by `PairGrid.names`.
Grams = np.ndarray | dict[str, np.ndarray]


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts) + words * GOLDEN_GAMMA


def code_kinds(pairs: np.ndarray) -> np.ndarray:
    """Return a bitmask of which codes in each pair are hashes, not ranks. Records compress best when grouped by it."""
    return ((pairs["context"] >> 63) * 2 + (pairs["word"] >> 63)).astype(np.uint8)


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of words that occur at least twice. All other tokens are counted under a null hash."""
    for batch in batches:
        hashes = [
            split_words(chunk["text"], lower=True).hashes().view(np.int64)
            for chunk in chunk_batches([batch])
        ]
        words, counts = (
            column.to_numpy()
            for column in pa.chunked_array(hashes, pa.int64()).value_counts().flatten()
        )
        yield pa.record_batch({"hash": words[counts > 1], "count": counts[counts > 1]})
        yield pa.record_batch(
            {
                "hash": pa.nulls(1, pa.int64()),
                "count": [len(batch) + int((counts == 1).sum())],
            }
        )


@dataclass(frozen=True)
class PairGrid:
    """Encodes words as 64-bit codes and assigns each n-gram of length `order` to a grid cell."""

    side: int
    common_words: Broadcast
    order: int

    @classmethod
    def for_texts(
        cls, texts: DataFrame, tokens_per_cell: int, order: int
    ) -> "PairGrid":
        spark = texts.sparkSession
        partial_counts = texts.select("text").mapInArrow(
            _word_counts, "hash LONG, count LONG"
        )
        with working_folder(spark) as staging_dir:
            counts = stage_table(
                partial_counts.groupBy("hash").agg(F.sum("count").alias("count")),
                staging_dir,
            )
            bucket = F.floor(4 * F.log2("count"))
            histogram = sorted(
                counts.groupBy(bucket).agg(F.count("hash"), F.sum("count")).collect(),
                reverse=True,
            )
            within_limit = (
                np.cumsum([n_words for _, n_words, _ in histogram]) <= MAX_SHORT_CODES
            )
            min_bucket = (
                histogram[within_limit.sum() - 1][0] if within_limit.any() else math.inf
            )
            top_words = counts.where(
                F.col("hash").isNotNull() & (bucket >= min_bucket)
            ).toArrow()
        ranked = (
            top_words.sort_by([("count", "descending"), ("hash", "ascending")])["hash"]
            .to_numpy()
            .view(np.uint64)
        )
        n_cells = shard_count(
            spark,
            sum(n_tokens for _, _, n_tokens in histogram) * (order - 1) ** 2,
            tokens_per_cell,
        )
        return cls(
            math.ceil(math.sqrt(n_cells)),
            spark.sparkContext.broadcast(pd.Index(ranked)),
            order,
        )

    @property
    def cells(self) -> int:
        return self.side**2

    def home_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the shard that stores each word's totals.

        There are as many shards as cells, and each cell exchanges data with only a few of them.
        """
        return mix64(codes) % self.cells

    def home_route(self, dtype: np.dtype, n_shards: int | None = None) -> Route:
        """Return the shuffle route between cells and home shards.

        Fan-out is limited to one row and one column for single words, but longer contexts can hash to any shard.
        """
        return Route.to(
            n_shards or self.cells, dtype, reach=self.side if self.order == 2 else None
        )

    @property
    def names(self) -> list[str]:
        """The n-gram field names, ordered from the last token to the first."""
        return [
            "word",
            "context",
            *(f"back_{distance}" for distance in range(2, self.order)),
        ]

    def gram_type(self, value_field: str) -> np.dtype:
        """Return the structured dtype for an n-gram plus an integer field named `value_field`."""
        return np.dtype([*((name, "<u8") for name in self.names), (value_field, "<i8")])

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """Replace rank codes with word hashes, which unlike ranks do not depend on how the texts were batched."""
        by_rank = np.append(
            np.uint64(BOUNDARY), self.common_words.value.to_numpy() | _IS_HASH
        )
        return np.where(
            codes >= _IS_HASH, codes, by_rank.take(codes.view(np.int64), mode="clip")
        )

    def contexts(self, ngrams: Grams) -> list[np.ndarray]:
        """Return the context codes of the n-grams, one array per context length from 1 to `order - 1`."""
        codes = [ngrams["context"]]
        for name in self.names[2:]:
            codes.append(
                pair_keys(self.hashes(codes[-1]), self.hashes(ngrams[name])) | _IS_HASH
            )
        return codes

    def grams(
        self, batch: pa.RecordBatch
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, the grid cell of each n-gram and the token count of each text."""
        parts = [
            self._pairs_of_piece(chunk["text"]) for chunk in chunk_batches([batch])
        ]
        contexts, words, cells, counts = map(np.concatenate, zip(*parts))
        columns = [words, contexts]
        while len(columns) < self.order:
            columns.append(
                np.where(columns[-1] == BOUNDARY, BOUNDARY, np.roll(columns[-1], 1))
            )
        return dict(zip(self.names, columns)), cells, counts

    def _pairs_of_piece(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        spans = split_words(texts, lower=True)
        hashes, offsets = spans.hashes(), spans.offsets
        ranks = self.common_words.value.get_indexer(hashes)
        words = np.insert(
            np.where(ranks < 0, hashes | 1 << 63, (ranks + 1).view(np.uint64)),
            offsets[1:],
            BOUNDARY,
        )
        grid_cols = (mix64(words) % self.side).astype(np.int32)
        return (
            np.roll(words, 1),
            words,
            np.roll(grid_cols, 1) * self.side + grid_cols,
            np.diff(offsets) + 1,
        )
