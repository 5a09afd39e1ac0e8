"""Score texts with a language model that is too large to broadcast.

Each token is shuffled to the grid cell that stores its (context, word) pair. The cell looks up word statistics in the
word shards, computes probabilities, and emits partial sums per document. Skewed cells are replicated across tasks.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.arrays import mix64, sizes_to_offsets, concat_ranges
from shelfstream.llm.identity import deduplicate_by_id
from shelfstream.llm.packed import PACKED_SCHEMA, group_by_shard, make_records, unpack
from shelfstream.llm.pitman_yor import (
    PAIR_DTYPE,
    Franchise,
    LanguageModel,
    count_customers,
)
from shelfstream.llm.routes import Route
from shelfstream.llm.runtime import select_texts
from shelfstream.llm.word_pairs import code_kinds, pair_keys

# Logarithms are summed as fixed-point integers in these units, so the result does not depend on summation order.
_BASE_UNIT = 2.0**-32
_SCORE_UNIT = 2.0**-24

_TOKENS_PER_BATCH = 1 << 16
_SUM_COLUMNS = ("n_tokens", "n_unknown", "log_counts", "log_probability")

_LOOKUP_REQUEST_DTYPE = np.dtype([("word", "<u8"), ("shard", "<i4")])
_SUMS_DTYPE = np.dtype([(name, "<i8") for name in ("doc_id", *_SUM_COLUMNS)])


def _find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `keys`, or -1 if it is missing."""
    codes, unique_keys = pd.factorize(np.concatenate([keys, lookup_keys]))
    indices = np.full(len(unique_keys), -1, np.int32)
    indices[codes[: len(keys)]] = np.arange(len(keys))
    return indices[codes[len(keys) :]]


def _sum_by_doc_id(doc_ids: np.ndarray, columns: Iterable[np.ndarray]) -> np.ndarray:
    group_ids, unique_ids = pd.factorize(doc_ids, sort=True)
    sums = make_records(_SUMS_DTYPE, doc_id=unique_ids)
    for name, values in zip(_SUM_COLUMNS, columns):
        total = np.zeros(len(unique_ids), np.int64)
        np.add.at(total, group_ids, np.ascontiguousarray(values, np.int64))
        sums[name] = total
    return sums


class _Scorer:
    """Stages of the scoring pipeline. Cell `c` maps to the shards in `range(first_shards[c], first_shards[c + 1])`."""

    def __init__(self, franchise: Franchise, first_shards: Broadcast):
        self.franchise = franchise
        self.first_shards = first_shards
        grid = franchise.grid
        num_shards = int(first_shards.value[-1])
        self.tokens = Route.to(num_shards, grid.gram_type("doc_id"))
        self.sums = Route.to(grid.cells, _SUMS_DTYPE)
        self.questions = grid.home_route(_LOOKUP_REQUEST_DTYPE)
        self.answers = grid.home_route(franchise.sampling.word_type, num_shards)

    def send_tokens(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        offsets = self.first_shards.value
        for batch in batches:
            ngrams, cells, counts = self.franchise.grid.grams(batch)
            doc_ids = batch["doc_id"].to_numpy()
            salts = np.repeat((mix64(doc_ids) >> 33).astype(np.int32), counts)
            tokens = make_records(
                self.tokens.dtype, **ngrams, doc_id=np.repeat(doc_ids, counts)
            )
            yield self.tokens.send(
                tokens,
                offsets[cells] + salts % np.diff(offsets)[cells],
                alike=code_kinds(tokens),
            )

    def copy_cells(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = self.first_shards.value
        for batch in batches:
            cells = batch["shard"].to_numpy()
            replicas = np.diff(offsets)[cells]
            for row, shard in zip(
                np.repeat(np.arange(len(batch)), replicas),
                concat_ranges(offsets[cells], replicas),
            ):
                yield batch.slice(row, 1).set_column(0, "shard", pa.array([shard]))

    def ask(self, shard: pa.Table) -> pa.Table:
        grid = self.franchise.grid
        tokens = unpack(shard["records"], self.tokens.dtype)
        words = np.concatenate(
            [pd.unique(codes) for codes in (tokens["word"], *grid.contexts(tokens))]
        )
        requests = make_records(
            _LOOKUP_REQUEST_DTYPE,
            word=np.sort(pd.unique(words)),
            shard=shard["shard"][0].as_py(),
        )
        return pa.table(self.questions.send(requests, grid.home_of(requests["word"])))

    def answer(self, word_shard: pa.Table, received: pa.Table) -> pa.Table:
        words = unpack(word_shard["words"], self.answers.dtype)
        requests = unpack(received["records"], _LOOKUP_REQUEST_DTYPE)
        indices = pd.Index(words["word"]).get_indexer(requests["word"])
        return pa.table(
            self.answers.send(
                words.take(indices[indices >= 0]), requests["shard"][indices >= 0]
            )
        )

    def score(self, shard: pa.Table, model_shard: pa.Table) -> pa.Table:
        model = self.franchise
        restaurants = self.franchise.sampling.contexts
        tokens = unpack(shard["records"], self.tokens.dtype)
        contexts = model.grid.contexts(tokens)
        dish_weights, dish_indices = self._own_weights(
            model_shard, contexts, tokens["word"]
        )
        # The all-zero sentinel at index -1 represents every word and context not seen in training.
        words = np.append(
            unpack(model_shard["records"].drop_null(), self.answers.dtype),
            np.zeros(1, self.answers.dtype),
        )
        backoff_weights = restaurants.parent_weight(words["hosted"])
        totals = restaurants.strength + words["seated"]
        index = pd.Index(words["word"][:-1])
        root_probs = self._in_root(words)
        probs = np.empty(len(tokens))
        word_indices, *context_indices = (
            index.get_indexer(codes) for codes in (tokens["word"], *contexts)
        )
        for start in range(0, len(tokens), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            sample_probs = root_probs.take(word_indices[batch], 0)
            for context_rows, dish_rows in zip(context_indices, dish_indices):
                sample_probs *= backoff_weights.take(context_rows[batch], 0)
                sample_probs += dish_weights.take(dish_rows[batch], 0)
                sample_probs /= totals.take(context_rows[batch], 0)
            probs[batch] = sum(sample_probs.T) / model.sampling.samples

        def iter_columns() -> Iterator[np.ndarray]:
            yield np.ones(len(tokens), np.int64)
            yield word_indices < 0
            yield np.rint(np.log10(words["count"] + 1) / _BASE_UNIT)[word_indices]
            yield np.rint(np.log10(probs) / _SCORE_UNIT)

        sums = _sum_by_doc_id(tokens["doc_id"], iter_columns())
        return pa.table(self.sums.send(sums, mix64(sums["doc_id"]) % model.grid.cells))

    def _in_root(self, words: np.ndarray) -> np.ndarray:
        """Return each word's probability under the root distribution, per sample."""
        model = self.franchise
        root = self.franchise.sampling.root
        retained = slice(-self.franchise.sampling.samples, None)
        weights = root.own_weight(words["served"], words["root_tables"])
        weights += root.parent_weight(model.root_tables[retained]) / (
            model.vocabulary + 1
        )
        return weights / (root.strength + model.root_customers[retained])

    def _own_weights(
        self, model_shard: pa.Table, contexts: list[np.ndarray], words: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the cell's dish weights per sample and, for each context length, the row index of each token's dish.

        The last two rows represent all singleton pairs and all pairs not seen in training, respectively.
        """
        sampling = self.franchise.sampling
        singletons = unpack(model_shard["lone"].drop_null(), PAIR_DTYPE)
        dishes = unpack(model_shard["dishes"].drop_null(), sampling.dish_type)
        weights = np.zeros((len(dishes) + 2, sampling.samples))
        weights[-2] = sampling.contexts.own_weight(1, 1)
        for sample, tables in enumerate(dishes["tables"].T):
            weights[:-2, sample] = sampling.contexts.own_weight(
                count_customers(dishes, tables), tables
            )
        keys = np.concatenate(
            [
                pair_keys(pairs["context"], pairs["word"])
                for pairs in (dishes, singletons)
            ]
        )
        return weights, [
            np.minimum(_find_key_indices(keys, pair_keys(codes, words)), len(dishes))
            for codes in contexts
        ]


def _merge_document_sums(shard: pa.Table) -> pa.Table:
    partial_sums = unpack(shard["records"], _SUMS_DTYPE)
    sums = _sum_by_doc_id(
        partial_sums["doc_id"], (partial_sums[name] for name in _SUM_COLUMNS)
    )
    return pa.table(
        {name: np.ascontiguousarray(sums[name]) for name in _SUMS_DTYPE.names}
    )


def _compute_shard_offsets(model: LanguageModel) -> np.ndarray:
    """Return shard offsets that give each cell at least one shard, in proportion to its share of training tokens."""
    cells = model.cells.where("tokens > 0").select("shard", "tokens").toArrow()
    franchise = model.franchise
    replicas = np.ones(franchise.grid.cells, np.int64)
    token_fractions = cells["tokens"].to_numpy() / max(franchise.tokens, 1)
    replicas[cells["shard"].to_numpy()] = np.maximum(
        np.round(token_fractions * franchise.grid.cells), 1
    )
    return sizes_to_offsets(replicas).astype(np.int32)


def score_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document using the model's predictive probabilities, averaged over its samples.

    Returns `doc_id`, `n_tokens` (words plus the end token), `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (unigram log10 probability with add-one smoothing), `score` (model log10 probability) and `perplexity`.

    A null or empty text is just the end token, and long texts are not truncated. Rows are deduplicated by id, keeping
    the greatest text. Rows with a null id are dropped, as no result could refer to them. Empty input gives no rows.
    """
    franchise = model.franchise
    offsets = _compute_shard_offsets(model)
    scorer = _Scorer(franchise, docs.sparkSession.sparkContext.broadcast(offsets))
    texts = deduplicate_by_id(select_texts(docs)).where(F.col("doc_id").isNotNull())
    num_shards = int(offsets[-1])
    num_word_shards = franchise.grid.cells

    tokens = scorer.tokens.received(texts.mapInArrow(scorer.send_tokens, PACKED_SCHEMA))
    requests = scorer.questions.received(
        tokens.applyInArrow(lambda shard: scorer.ask(shard), PACKED_SCHEMA)
    )
    lookup_groups = group_by_shard(model.words, num_word_shards).cogroup(requests)
    responses = scorer.answers.relayed(
        lookup_groups.applyInArrow(
            lambda word_shard, received: scorer.answer(word_shard, received),
            PACKED_SCHEMA,
        )
    )
    cells = model.cells.select("shard", "lone", "dishes")
    model_shards = cells.mapInArrow(scorer.copy_cells, cells.schema).unionByName(
        responses, allowMissingColumns=True
    )
    scoring_groups = tokens.cogroup(group_by_shard(model_shards, num_shards))
    partial_sums = scorer.sums.received(
        scoring_groups.applyInArrow(
            lambda shard, model_shard: scorer.score(shard, model_shard), PACKED_SCHEMA
        )
    )
    sums = partial_sums.applyInArrow(
        _merge_document_sums, ", ".join(f"{name} LONG" for name in _SUMS_DTYPE.names)
    )

    n_tokens = F.col("n_tokens")
    score = F.col("log_probability") * _SCORE_UNIT
    base_score = F.col("log_counts") * _BASE_UNIT - n_tokens * math.log10(
        franchise.tokens + franchise.vocabulary + 1
    )
    return sums.select(
        "doc_id",
        n_tokens,
        (n_tokens - F.col("n_unknown")).alias("n_known"),
        F.lit(franchise.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
