"""Train a hierarchical Pitman-Yor language model (Teh 2006) of any order on all n-grams of a corpus.

The model uses the Chinese restaurant franchise representation: each context has a restaurant, and a dish is a word in
that restaurant. The customers of a full-length context are the tokens that follow it. Every table is in turn a customer
of the parent restaurant, whose context drops the earliest word. Single-word contexts share one root, whose base
distribution is uniform over the vocabulary plus one unknown word.

The seating is sampled by blocked Gibbs sweeps over two DataFrames. `cells` partitions the dishes of the context
restaurants over a grid, co-locating each with its parent dish. `words` holds the words and longer contexts, each with
its restaurant's totals and its counts in the root. In a sweep, cells send their table counts to the word shards, which
resample the root and return updated weights, and the cells then resample their dishes. Singleton dishes always have one
table and are skipped. When sampling a parent's distribution, its total and the share of new tables are approximated by
their means.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.arrays import run_offsets
from shelfstream.llm.dice import KeyedRandom
from shelfstream.llm.packed import (
    PACKED_SCHEMA,
    group_by_shard,
    pack,
    make_records,
    unpack,
)
from shelfstream.llm.routes import Route
from shelfstream.llm.runtime import stage_table, select_texts
from shelfstream.llm.seating import Restaurants
from shelfstream.llm.word_pairs import TOKENS_PER_CELL, PairGrid, code_kinds, pair_keys
from shelfstream.sources.scratch import working_folder

# A (context, word) pair. `depth` is the context length minus one.
PAIR_DTYPE = np.dtype([("context", "<u8"), ("word", "<u8"), ("depth", "<i4")])
# A cell's partial counts for a word: tables (`hosted`) and customers (`seated`) in the word's restaurant, tables that
# draw the word from the root (`served`), and occurrences of the word (`count`).
_COUNT_FIELDS = ("hosted", "seated", "served", "count")
_COUNTS_DTYPE = np.dtype(
    [("word", "<u8"), ("cell", "<i4"), *((name, "<i8") for name in _COUNT_FIELDS)]
)
_WEIGHTS_DTYPE = np.dtype(
    [
        ("word", "<u8"),
        ("openness", "<f4"),
        ("root_probability", "<f4"),
        ("seated", "<f4"),
    ]
)


@dataclass(frozen=True)
class SamplingSettings:
    """Context and root hyperparameters, numbers of burn-in and retained sweeps, random seed and n-gram order."""

    contexts: Restaurants = Restaurants(discount=0.9, strength=20.0)
    root: Restaurants = Restaurants(discount=0.6, strength=1.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    order: int = 2

    def __post_init__(self):
        if self.order < 2 or self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "a model has an order of 2 or more, and keeps at least one of its sweeps"
            )

    @property
    def dish_type(self) -> np.dtype:
        """Dish record dtype: the pair, its `parent` dish's index in the cell, its count, and its tables per sample."""
        return np.dtype(
            [
                *PAIR_DTYPE.descr,
                ("parent", "<i4"),
                ("count", "<i8"),
                ("tables", "<i8", (self.samples,)),
            ]
        )

    @property
    def word_type(self) -> np.dtype:
        """Word record dtype: its count, plus per-sample table and customer counts in its restaurant and in the root.

        A multi-word context is stored as a word with a count of zero.
        """
        per_sample = [
            (name, "<i8", (self.samples,))
            for name in ("hosted", "seated", "root_tables", "served")
        ]
        return np.dtype([("word", "<u8"), ("count", "<i8"), *per_sample])


@dataclass(frozen=True)
class Franchise:
    """Model metadata that tasks need in addition to the model's DataFrames.

    Root totals are recorded at initialization and after each sweep, so they also serve as a convergence diagnostic.
    """

    sampling: SamplingSettings
    grid: PairGrid
    tokens: int
    vocabulary: int
    root_customers: np.ndarray
    root_tables: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model.

    For each `shard`, `cells` holds the token count (`tokens`), packed singleton pairs (`lone`) and other packed
    `dishes`. `words` holds packed word records.
    """

    franchise: Franchise
    cells: DataFrame
    words: DataFrame


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | int, num_groups: int
) -> np.ndarray:
    sums = np.zeros(num_groups, np.int64)
    np.add.at(
        sums, group_ids, values if np.isscalar(values) else np.ascontiguousarray(values)
    )
    return sums


def _aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's group id, a representative row index per group, and the total count per group."""
    group_ids, unique_keys = pd.factorize(keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[group_ids] = np.arange(len(group_ids))
    return group_ids, indices, _sum_by_group(group_ids, counts, len(unique_keys))


def _make_shard_row(shard_id: int, **columns: np.ndarray | int) -> pa.Table:
    values = {
        name: [pack(value) if isinstance(value, np.ndarray) else int(value)]
        for name, value in columns.items()
    }
    return pa.table({"shard": [shard_id], **values})


def _push_sample(records: np.ndarray, **sample: np.ndarray) -> None:
    for name, values in sample.items():
        records[name] = np.column_stack([records[name][:, 1:], values])


def count_customers(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the customer count of each dish. Occurrences that share a table in a longer context count once."""
    children = np.flatnonzero(dishes["depth"])
    excess_counts = dishes["count"][children] - tables[children]
    return dishes["count"] - _sum_by_group(
        dishes["parent"][children], excess_counts, len(dishes)
    )


def _slice_by_depth(dishes: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(run_offsets(dishes["depth"]))]


def _seat_customers(
    dishes: np.ndarray, choose_tables: Callable[[slice, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Add a sample of table counts from `choose_tables(level, customers)`, processing the longest contexts first."""
    tables = np.ones(len(dishes), np.int64)
    for level in reversed(_slice_by_depth(dishes)):
        tables[level] = choose_tables(level, count_customers(dishes, tables)[level])
    _push_sample(dishes, tables=tables)
    return dishes


def _build_dishes(
    ngrams: np.ndarray, grid: PairGrid, dish_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Build singleton pairs and other dishes from n-gram counts, shortest contexts first and sorted to pack well."""
    singletons = []
    dishes = []
    parents = np.zeros(len(ngrams), np.int32)
    for depth, contexts in enumerate(grid.contexts(ngrams)):
        group_ids, indices, counts = _aggregate_by_key(
            pair_keys(contexts, ngrams["word"]), ngrams["count"]
        )
        pairs = make_records(
            PAIR_DTYPE,
            context=contexts[indices],
            word=ngrams["word"][indices],
            depth=depth,
        )
        ranks = [
            pd.factorize(pairs[name], sort=True)[0] for name in ("context", "word")
        ]
        order = np.argsort(
            code_kinds(pairs).astype(np.int64) << 60 | ranks[0] << 30 | ranks[1]
        )
        is_singleton = (counts == 1)[order]
        repeated, dish_indices = order[~is_singleton], np.zeros(len(pairs), np.int32)
        dish_indices[repeated] = sum(map(len, dishes)) + np.arange(len(repeated))
        columns = {name: pairs[name][repeated] for name in PAIR_DTYPE.names}
        singletons.append(pairs.take(order[is_singleton]))
        dishes.append(
            make_records(
                dish_type,
                **columns,
                parent=parents[indices[repeated]],
                count=counts[repeated]
            )
        )
        parents = dish_indices[group_ids]
    return np.concatenate(singletons), np.concatenate(dishes)


def _init_cells(
    texts: DataFrame, grid: PairGrid, sampling: SamplingSettings
) -> DataFrame:
    """Build the cells, initializing each dish with roughly the expected table count for its number of customers."""
    route = Route.to(grid.cells, grid.gram_type("count"))

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, cells, _ = grid.grams(batch)
            _, indices, counts = _aggregate_by_key(
                pair_keys(grid.contexts(ngrams)[-1], ngrams["word"]), 1
            )
            records = make_records(
                route.dtype,
                **{name: codes[indices] for name, codes in ngrams.items()},
                count=counts
            )
            yield route.send(records, cells[indices], alike=code_kinds(records))

    def build_cell(cell: pa.Table) -> pa.Table:
        ngrams = unpack(cell["records"], route.dtype)
        singletons, dishes = _build_dishes(ngrams, grid, sampling.dish_type)
        dishes = _seat_customers(
            dishes, lambda _, customers: np.round(customers**sampling.contexts.discount)
        )
        return _make_shard_row(
            cell["shard"][0].as_py(),
            tokens=ngrams["count"].sum(),
            lone=singletons,
            dishes=dishes,
        )

    partial_counts = route.received(
        texts.select("text").mapInArrow(count_ngrams, PACKED_SCHEMA)
    )
    return partial_counts.applyInArrow(
        build_cell, "shard LONG, tokens LONG, lone BINARY, dishes BINARY"
    )


def _flat_map_shards(
    df: DataFrame, func: Callable[[int, pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply `func(shard_id, row)` to each row of a sharded DataFrame and return the packed records it emits."""
    return df.mapInArrow(
        lambda batches: (
            func(b["shard"][i].as_py(), b.slice(i, 1))
            for b in batches
            for i in range(len(b))
        ),
        PACKED_SCHEMA,
    )


def _cell_statistics(
    cell_id: int,
    dishes: np.ndarray,
    tables: np.ndarray | int,
    customers: np.ndarray | int,
    counts: np.ndarray | int,
) -> np.ndarray:
    """Aggregate a cell's dish counts by context and by word."""
    group_ids, words = pd.factorize(
        np.concatenate([dishes["context"], dishes["word"]]), sort=True
    )
    (context_ids, word_ids), is_root_child = (
        np.split(group_ids, 2),
        dishes["depth"] == 0,
    )
    terms = (
        (context_ids, tables),
        (context_ids, customers),
        (word_ids, tables * is_root_child),
        (word_ids, counts * is_root_child),
    )
    sums = {
        name: _sum_by_group(*term, len(words))
        for name, term in zip(_COUNT_FIELDS, terms)
    }
    return make_records(_COUNTS_DTYPE, word=words, cell=cell_id, **sums)


def _aggregate_word_statistics(
    words: np.ndarray, stats: np.ndarray
) -> dict[str, np.ndarray]:
    indices = np.searchsorted(words, stats["word"])
    return {
        name: _sum_by_group(indices, stats[name], len(words)) for name in _COUNT_FIELDS
    }


def _init_word_counts(
    cells: DataFrame, grid: PairGrid, sampling: SamplingSettings
) -> DataFrame:
    """Build the word shards with word counts and, in `fixed`, the constant table and customer counts of singletons."""
    route = grid.home_route(_COUNTS_DTYPE)

    def emit_stats(cell_id: int, row: pa.RecordBatch) -> pa.RecordBatch:
        singletons = unpack(row["lone"], PAIR_DTYPE)
        dishes = unpack(row["dishes"], sampling.dish_type)
        parts = _cell_statistics(cell_id, singletons, 1, 1, 1), _cell_statistics(
            cell_id, dishes, 0, 0, dishes["count"]
        )
        return pa.concat_batches(
            [route.send(stats, grid.home_of(stats["word"])) for stats in parts]
        )

    def merge_stats(word_shard: pa.Table) -> pa.Table:
        stats = unpack(word_shard["records"], _COUNTS_DTYPE)
        words = np.sort(pd.unique(stats["word"]))
        sums = _aggregate_word_statistics(words, stats)
        counts = sums.pop("count")
        return _make_shard_row(
            word_shard["shard"][0].as_py(),
            vocabulary=np.count_nonzero(counts),
            words=make_records(sampling.word_type, word=words, count=counts),
            fixed=make_records(_COUNTS_DTYPE, **sums),
        )

    stats = route.received(_flat_map_shards(cells, emit_stats))
    return stats.applyInArrow(
        merge_stats, "shard LONG, vocabulary LONG, words BINARY, fixed BINARY"
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. Draws are keyed by word hashes, so they are deterministic across grids and task retries."""

    number: int
    sampling: SamplingSettings
    grid: PairGrid
    vocabulary: int

    def _dice(self, step: int, keys: np.ndarray) -> KeyedRandom:
        return KeyedRandom(keys, self.sampling.seed, self.number << 8 | step)

    def reseat_root(
        self, words: DataFrame, cells: DataFrame, root_tables: int
    ) -> DataFrame:
        """Resample the root's seating, with the cells' tables as its customers, and store it as the latest sample."""
        sampling = self.sampling
        grid = self.grid
        route = self.grid.home_route(_COUNTS_DTYPE)
        [openness] = sampling.root.draw_openness(
            np.array([root_tables]), self._dice(0, np.zeros(1))
        )

        def emit_stats(cell_id: int, row: pa.RecordBatch) -> pa.RecordBatch:
            dishes = unpack(row["dishes"], sampling.dish_type)
            tables = dishes["tables"][:, -1]
            stats = _cell_statistics(
                cell_id, dishes, tables, count_customers(dishes, tables), 0
            )
            return route.send(stats, grid.home_of(stats["word"]))

        def resample_shard(word_shard: pa.Table, received: pa.Table) -> pa.Table:
            shard_id = word_shard["shard"][0].as_py()
            stats = unpack(received["records"], _COUNTS_DTYPE)
            records = unpack(word_shard["words"], sampling.word_type)
            fixed = unpack(word_shard["fixed"], _COUNTS_DTYPE)
            sums = _aggregate_word_statistics(records["word"], stats)
            context_tables, context_customers, root_customers = (
                fixed[name] + sums[name] for name in ("hosted", "seated", "served")
            )
            new_table_weights = np.full(len(records), openness / (self.vocabulary + 1))
            tables = sampling.root.draw_tables(
                root_customers,
                new_table_weights,
                self._dice(1, grid.hashes(records["word"])),
            )
            _push_sample(
                records,
                hosted=context_tables,
                seated=context_customers,
                served=root_customers,
                root_tables=tables,
            )
            request_flags = {name: stats[name] > 0 for name in ("hosted", "served")}
            requests = make_records(
                _COUNTS_DTYPE, word=stats["word"], cell=stats["cell"], **request_flags
            )
            return _make_shard_row(
                shard_id,
                words=records,
                fixed=fixed,
                askers=requests,
                customers=root_customers.sum(),
                tables=tables.sum(),
            )

        stats = route.received(
            _flat_map_shards(cells.select("shard", "dishes"), emit_stats)
        )
        word_shards = group_by_shard(
            words.select("shard", "words", "fixed"), grid.cells
        )
        schema = "shard LONG, words BINARY, fixed BINARY, askers BINARY, customers LONG, tables LONG"
        return word_shards.cogroup(stats).applyInArrow(resample_shard, schema)

    def _reseat_dishes(self, dishes: np.ndarray, responses: np.ndarray) -> np.ndarray:
        """Sample the restaurants' distributions from the root down, then table counts from the longest contexts up."""
        restaurants = self.sampling.contexts
        index = pd.Index(responses["word"])
        prev_tables = dishes["tables"][:, -1]
        context_indices = index.get_indexer(dishes["context"])
        word_indices = index.get_indexer(dishes["word"])
        keys = pair_keys(
            self.grid.hashes(dishes["context"]), self.grid.hashes(dishes["word"])
        )
        openness = responses["openness"][context_indices].astype(np.float64)
        new_table_weights = openness * responses["root_probability"][word_indices]
        for parents, level in pairwise(_slice_by_depth(dishes)):
            dish_weights = restaurants.own_weight(
                count_customers(dishes, prev_tables), prev_tables
            )[parents]
            weights = (
                self._dice(4, keys[parents]).gamma(dish_weights)
                + new_table_weights[parents]
            )
            probs = weights / (
                restaurants.strength + responses["seated"][context_indices[parents]]
            )
            new_table_weights[level] = (
                openness[level] * probs[dishes["parent"][level] - parents.start]
            )

        def sample_tables(level: slice, customers: np.ndarray) -> np.ndarray:
            return restaurants.draw_tables(
                customers, new_table_weights[level], self._dice(5, keys[level])
            )

        return _seat_customers(dishes, sample_tables)

    def reseat_contexts(
        self, words: DataFrame, cells: DataFrame, root_customers: int, root_tables: int
    ) -> DataFrame:
        """Resample the table counts of the context restaurants.

        The root distribution and each restaurant's `openness` (the scale factor of its new-table weights) are sampled
        first, given the previous seating.
        """
        sampling = self.sampling
        root = self.sampling.root
        route = self.grid.home_route(_WEIGHTS_DTYPE)

        def emit_weights(shard_id: int, word_shard: pa.RecordBatch) -> pa.RecordBatch:
            records = unpack(word_shard["words"], sampling.word_type)
            requests = unpack(word_shard["askers"], _COUNTS_DTYPE)
            indices, requested_words = pd.factorize(requests["word"])
            records = records.take(np.searchsorted(records["word"], requested_words))
            keys = self.grid.hashes(requested_words)
            dish_weights = root.own_weight(
                records["served"][:, -1], records["root_tables"][:, -1]
            )
            weights = self._dice(2, keys).gamma(
                np.where(records["count"], dish_weights, 1)
            )
            weights += root.parent_weight(root_tables) / (self.vocabulary + 1)
            openness = sampling.contexts.draw_openness(
                records["hosted"][:, -1], self._dice(3, keys)
            )
            responses = make_records(
                _WEIGHTS_DTYPE,
                word=requests["word"],
                openness=openness[indices] * requests["hosted"],
                root_probability=weights[indices]
                * requests["served"]
                / (root.strength + root_customers),
                seated=(
                    records["seated"][indices, -1] * requests["hosted"]
                    if sampling.order > 2
                    else 0
                ),
            )
            return route.send(responses, requests["cell"])

        def resample_cell(cell: pa.Table, received: pa.Table) -> pa.Table:
            dishes = unpack(cell["dishes"], sampling.dish_type)
            responses = unpack(received["records"], _WEIGHTS_DTYPE)
            return _make_shard_row(
                cell["shard"][0].as_py(), dishes=self._reseat_dishes(dishes, responses)
            )

        responses = route.received(
            _flat_map_shards(words.select("shard", "words", "askers"), emit_weights)
        )
        grouped_cells = group_by_shard(cells.select("shard", "dishes"), self.grid.cells)
        return grouped_cells.cogroup(responses).applyInArrow(
            resample_cell, "shard LONG, dishes BINARY"
        )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [
        total or 0 for total in df.select([F.sum(name) for name in columns]).first()
    ]


def train_language_model(
    docs: DataFrame,
    sampling: SamplingSettings = SamplingSettings(),
    tokens_per_cell: int = TOKENS_PER_CELL,
) -> LanguageModel:
    """Train on every token of every row: its words, with ASCII letters lowercased, followed by one end token.

    No word or n-gram is pruned, so the model grows with the corpus; it is staged as tables in the shared folder. Words
    and contexts are identified by 63-bit hashes. The model depends only on the texts and `sampling`, not on
    partitioning or `tokens_per_cell`. A null or empty text is just the end token, long texts are not truncated, ids are
    ignored, and duplicate rows are all counted. A model trained on empty input gives the unknown word probability 1.
    """
    texts = select_texts(docs)
    grid = PairGrid.for_texts(texts, tokens_per_cell, sampling.order)
    initial_cells = cells = stage_table(_init_cells(texts, grid, sampling))
    with working_folder(docs.sparkSession) as folder:
        words = stage_table(_init_word_counts(cells, grid, sampling), folder)
        (num_tokens,), (vocab_size,) = _sum_columns(cells, "tokens"), _sum_columns(
            words, "vocabulary"
        )
        root_totals = [[0, vocab_size]]
        last_sweep = sampling.burn_in + sampling.samples
        for i in range(last_sweep + 1):
            sweep, staging_folder = _GibbsSweep(i, sampling, grid, vocab_size), (
                folder if i < last_sweep else None
            )
            if i:
                cells = stage_table(
                    sweep.reseat_contexts(words, cells, *root_totals[-1]),
                    staging_folder,
                )
            words = stage_table(
                sweep.reseat_root(words, cells, root_totals[-1][1]), staging_folder
            )
            root_totals.append(_sum_columns(words, "customers", "tables"))
    franchise = Franchise(
        sampling, grid, num_tokens, vocab_size, *np.array(root_totals[1:]).T
    )
    model_cells = initial_cells.drop("dishes").unionByName(
        cells, allowMissingColumns=True
    )
    return LanguageModel(franchise, model_cells, words.select("shard", "words"))
