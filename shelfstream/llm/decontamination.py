"""Detect training documents that contain test items.

Test items are indexed with BM25 weights. Each document passage is used as a query to retrieve all items that meet a
score threshold. Each candidate is then verified by the n-gram overlap of its question and answer with the document.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
)
from shelfstream.llm.files import new_file, read_if_present
from shelfstream.llm.runtime import (
    replace_invalid_utf8,
    configure_session,
    stage_table,
    select_texts,
)
from shelfstream.llm.wand import BlockMaxIndex
from shelfstream.llm.words import chunk_batches, split_terms
from shelfstream.operators.groups import lookup_join
from shelfstream.operators.key_filters import prefiltered_anti_join
from shelfstream.sources.folders import Folder
from shelfstream.sources.scratch import working_folder

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Approximate limit on postings per index (about 50 MB).
MAX_INDEX_POSTINGS = 1_000_000

# Approximate number of terms (8 bytes each) that a task buffers while it loads each additional index in turn.
HELD_TERMS = 8_000_000

_MATCH_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "item_id", "text_hash")),
        *(
            (name, pa.float64())
            for name in ("score", "question_overlap", "answer_overlap", "overlap")
        ),
        ("leaked", pa.bool_()),
    ]
)
_MATCH_SCHEMA = (
    "doc_id LONG, item_id LONG, text_hash LONG, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE, "
    "overlap DOUBLE, leaked BOOLEAN"
)


@dataclass(frozen=True)
class LeakSettings:
    """Retrieval and verification settings for leak detection.

    Items are indexed in chunks of at most `stride` terms. Passages are sliding windows of twice that size with a step
    of `stride`, so a copied chunk is fully contained in one of them. A chunk is retrieved if the passage reaches the
    fraction `min_score` of the chunk's BM25 score against itself. An item's term overlaps if it is part of an `ngram`
    that also occurs in the document. The item has leaked if the overlapping fraction reaches `min_overlap`, either
    for the whole item or for a question of at least `min_question_terms` terms.
    """

    stride: int = 64
    min_score: float = 0.6
    ngram: int = 4
    min_overlap: float = 0.6
    min_question_terms: int = 20


def split_question_and_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text`, returning `item_id`, `question` and `answer`.

    The question ends at the last question mark. If there is none, the last sentence or line is the answer.
    """
    text = F.coalesce("text", F.lit(""))
    through_question_mark = F.regexp_extract(text, r"(?s)^.*\?", 0)
    before_last_sentence = F.regexp_extract(text, r"(?s)^.*(?:[.!]\s|\n)(?=\s*+\S)", 0)
    question = F.coalesce(
        F.nullif(through_question_mark, F.lit("")),
        F.nullif(before_last_sentence, F.lit("")),
        text,
    )
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def _tokenize_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {"item_id": batch["item_id"]}
        for part in ("question", "answer"):
            terms = split_terms(batch[part])
            columns[part] = pa.ListArray.from_arrays(
                terms.offsets.astype(np.int32), terms.hashes().view(np.int64)
            )
        yield pa.record_batch(columns)


def _chunk_items(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Split items into even chunks of `terms`. Long questions are also chunked separately, as they may leak alone."""

    def chunk_terms(terms):
        num_chunks = F.greatest(F.ceil(F.size(terms) / settings.stride), F.lit(1))
        size = F.ceil(F.size(terms) / num_chunks)
        return F.transform(
            F.sequence(F.lit(0), num_chunks - 1),
            lambda i: F.slice(terms, i * size + 1, size),
        )

    question_chunks = F.when(
        F.size("question") >= settings.min_question_terms,
        chunk_terms(F.col("question")),
    ).otherwise(F.array())
    all_chunks = F.array_distinct(
        F.concat(chunk_terms(F.concat("question", "answer")), question_chunks)
    )
    return items.select(
        "item", F.posexplode(all_chunks).alias("piece", "terms")
    ).filter(F.size("terms") > 0)


def _build_bm25_postings(item_chunks: DataFrame) -> DataFrame:
    """Return the BM25 `weight` of each (`item`, `piece`, `term`), using statistics across all items."""
    num_chunks, mean_length = item_chunks.select(
        F.count("*"), F.avg(F.size("terms"))
    ).first()
    frequencies = stage_table(
        item_chunks.select(
            "item",
            "piece",
            F.size("terms").alias("length"),
            F.explode("terms").alias("term"),
        )
        .groupBy("item", "piece", "length", "term")
        .agg(F.count("*").alias("frequency"))
    )
    idf = frequencies.groupBy("term").agg(
        F.log((num_chunks + 1) / (F.count("*") + 0.5)).alias("idf")
    )
    saturation = F.col("frequency") + K1 * (
        1 - B + B * F.col("length") / (mean_length or 1.0)
    )
    weight = F.col("idf") * F.col("frequency") * (K1 + 1) / saturation
    return lookup_join(frequencies, idf, ["term"], "item").select(
        "item", "piece", "term", weight.alias("weight")
    )


def _hash_ngrams(terms: np.ndarray, length: int) -> np.ndarray:
    count = max(len(terms) - length + 1, 0)
    return reduce(
        lambda acc, shift: acc * GOLDEN_GAMMA + terms[shift : shift + count],
        range(1, length),
        terms[:count],
    )


class _Terms(NamedTuple):
    """A tokenized batch: the document rows without their `text` column, plus term hashes and offsets."""

    docs: pa.RecordBatch
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> "_Terms":
        terms = split_terms(docs["text"])
        # `take` copies the rows so that they do not keep the text buffer alive.
        return cls(
            docs.drop_columns("text").take(np.arange(len(docs))),
            terms.hashes(),
            terms.offsets,
        )


class _Searcher:
    """An index over one shard of the items, plus their terms for verifying retrieved candidates."""

    def __init__(self, items: pa.Table, postings: pa.Table, settings: LeakSettings):
        self._items = items.sort_by("item").combine_chunks()
        self._settings = settings
        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "piece", "term")]
        )
        item_indices = np.searchsorted(
            self._items["item"].to_numpy(), postings["item"].to_numpy()
        )
        keys, entries = np.unique(
            item_indices << 32 | postings["piece"].to_numpy(), return_inverse=True
        )
        self._item_of_entry = keys >> 32
        weights = postings["weight"].to_numpy()
        relative_weights = weights / np.bincount(entries, weights)[entries]
        self._index = BlockMaxIndex(
            postings["term"].to_numpy().view(np.uint64), entries, relative_weights
        )

    def matches(self, terms: _Terms) -> pa.RecordBatch:
        docs, hashes, offsets = terms
        rows = [
            {name: docs[name][doc_idx].as_py() for name in ("doc_id", "text_hash")}
            | {"item_id": self._items["item_id"][item_idx].as_py(), "score": score}
            | self._verify(hashes[offsets[doc_idx] : offsets[doc_idx + 1]], item_idx)
            for (doc_idx, item_idx), score in self._retrieve(hashes, offsets).items()
        ]
        return pa.RecordBatch.from_pylist(rows, _MATCH_ARROW_SCHEMA)

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the highest passage score for each retrieved (document, item) pair."""
        stride = self._settings.stride
        vocab_size = max(len(self._index.vocabulary), 1)
        passage_counts = np.maximum(-(-np.diff(offsets) // stride) - 1, 1)
        doc_indices = offsets_to_parent_indices(sizes_to_offsets(passage_counts))
        starts = offsets[doc_indices] + stride * concat_ranges(0, passage_counts)
        ends = np.minimum(starts + 2 * stride, offsets[doc_indices + 1])
        term_ids = self._index.vocabulary.get_indexer(hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        in_vocab_starts = np.searchsorted(in_vocab, starts)
        lengths = np.searchsorted(in_vocab, ends) - in_vocab_starts
        key_bases = np.arange(len(starts) + 1) * vocab_size
        keys = (
            np.repeat(key_bases[:-1], lengths)
            + term_ids[in_vocab][concat_ranges(in_vocab_starts, lengths)]
        )
        keys = sorted_distinct(keys.astype(np.min_scalar_type(key_bases[-1])))
        query_offsets = np.searchsorted(keys, key_bases.astype(keys.dtype))
        query_terms = keys.astype(np.int64) - np.repeat(
            key_bases[:-1], np.diff(query_offsets)
        )
        best_scores = {}
        for passage, entry, score in self._index.search(
            query_terms, query_offsets, self._settings.min_score
        ):
            pair = int(doc_indices[passage]), int(self._item_of_entry[entry])
            best_scores[pair] = max(best_scores.get(pair, 0.0), min(score, 1.0))
        return best_scores

    def _verify(self, doc_terms: np.ndarray, item_idx: int) -> dict:
        settings = self._settings
        row = self._items.slice(item_idx, 1)
        question, answer = (
            row[part][0].values.to_numpy().view(np.uint64)
            for part in ("question", "answer")
        )
        length = min(settings.ngram, len(question) + len(answer))
        ngram_matches = np.isin(
            _hash_ngrams(np.append(question, answer), length),
            _hash_ngrams(doc_terms, length),
            kind="sort",
        )
        overlap_mask = np.convolve(ngram_matches, np.ones(length)) > 0
        masks = {
            "question_overlap": overlap_mask[: len(question)],
            "answer_overlap": overlap_mask[len(question) :],
        }
        result = {
            name: float(mask.mean()) if len(mask) else None
            for name, mask in masks.items()
        }
        question_leaked = (
            len(question) >= settings.min_question_terms
            and result["question_overlap"] >= settings.min_overlap
        )
        overlap = float(overlap_mask.mean())
        return result | {
            "overlap": overlap,
            "leaked": question_leaked or overlap >= settings.min_overlap,
        }


def _lots(
    batches: Iterable[pa.RecordBatch], buffer_limit: int
) -> Iterator[list[_Terms]]:
    buffer, buffer_size = [], 0
    for terms in map(_Terms.of, chunk_batches(batches)):
        buffer.append(terms)
        buffer_size += len(terms.hashes) + len(terms.offsets)
        if buffer_size >= buffer_limit:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer


def _search(
    texts: DataFrame, num_shards: int, build_searcher: Callable[[int], _Searcher]
) -> DataFrame:
    """Search all index shards in one pass over the texts. The first is broadcast; the rest go via shared storage."""
    spark = texts.sparkSession
    buffer_limit = HELD_TERMS if num_shards > 1 else 0
    broadcast_searcher = spark.sparkContext.broadcast(build_searcher(0))
    with working_folder(spark) as folder:
        uri = Folder(spark, folder).uri()
        for shard in range(1, num_shards):
            with new_file(uri, f"index-{shard}") as stream:
                stream.write(pickle.dumps(build_searcher(shard)))

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for buffer in _lots(batches, buffer_limit):
                for shard in range(num_shards):
                    searcher = (
                        pickle.loads(read_if_present(uri, f"index-{shard}"))
                        if shard
                        else broadcast_searcher.value
                    )
                    yield from map(searcher.matches, buffer)

        matches = stage_table(texts.mapInArrow(search_partition, _MATCH_SCHEMA))
    broadcast_searcher.unpersist()
    return matches


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    max_postings: int = MAX_INDEX_POSTINGS,
) -> DataFrame:
    """Return one row per document and retrieved item. `items` must have `item_id`, `question` and `answer`.

    The output columns are `doc_id`, `item_id`, `text_hash`, `score`, `question_overlap`, `answer_overlap`, `overlap`
    and `leaked`. Matching ignores case, punctuation and whitespace. Documents are read and tokenized once, without a
    shuffle. An index larger than `max_postings` is split into shards that each task loads in turn; this does not
    affect the result.

    Null texts, questions and answers are treated as empty. An empty question or answer has a null overlap, and an
    empty item or text matches nothing. Ids may be null or duplicated: each row of `docs` is searched in full, and
    identical rows of `items` are deduplicated.
    """
    configure_session(items.sparkSession)
    qa_pairs = items.select(F.col("item_id").cast("long"), "question", "answer")
    tokenized = qa_pairs.mapInArrow(
        _tokenize_items, "item_id LONG, question ARRAY<LONG>, answer ARRAY<LONG>"
    ).distinct()
    tokenized = stage_table(
        tokenized.withColumn(
            "item", F.xxhash64("item_id", F.size("question"), "question", "answer")
        )
    )
    postings = stage_table(_build_bm25_postings(_chunk_items(tokenized, settings)))
    num_shards = max(1, math.ceil(postings.count() / max_postings))

    def build_searcher(shard: int) -> _Searcher:
        in_shard = F.pmod("item", F.lit(num_shards)) == shard
        return _Searcher(
            tokenized.filter(in_shard).toArrow(),
            postings.filter(in_shard).toArrow(),
            settings,
        )

    return _search(
        replace_invalid_utf8(_with_text_hash(docs)), num_shards, build_searcher
    )


def build_leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, the leaked `item_ids` and their maximum `overlap` for each row of `docs`."""
    join_key = F.struct("doc_id", "text_hash").alias("key")
    leaks_by_doc = (
        leaks.filter("leaked")
        .groupBy(join_key)
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
        )
    )
    return (
        _with_text_hash(docs)
        .select(join_key)
        .join(leaks_by_doc, "key", "left")
        .select(
            "key.doc_id",
            F.col("overlap").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("overlap").alias("overlap"),
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that contain a leaked item, preserving all columns."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    keyed_docs = docs.select(F.struct("*").alias("row"), "doc_id", text_hash)
    return prefiltered_anti_join(
        keyed_docs, leaks.filter("leaked").select("doc_id", "text_hash").distinct()
    ).select("row.*")
