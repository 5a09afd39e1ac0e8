"""Learn an insult lexicon for any language from documents labelled as toxic or non-toxic.

A lexicon entry is either a word or a stem followed by `*`, which matches all longer words with that prefix.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.llm.abuse_grammar import INSULT_WEIGHTS, ROLES, SEED_INSULTS
from shelfstream.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
    to_lists,
    sum_lists,
)
from shelfstream.llm.shingles import shingle_sets
from shelfstream.llm.words import measure_texts, chunk_batches, split_terms
from shelfstream.sources.scratch import materialize

STEM_LENGTHS = range(3, 9)

# Minimum toxic document count and lift for an entry, where lift = (toxic rate - base rate) / (1 - base rate).
MIN_TOXIC_DOCUMENTS = 2
MIN_LIFT = 0.15

# Insults tend to co-occur. Entry selection assumes that a document with one, two, or more insults is toxic with these
# probabilities. An entry is selected if it raises the log-likelihood of the labels by at least `MIN_GAIN`.
TOXIC_PROBABILITIES = (0.3, 0.85, 0.98)
MIN_GAIN = 7.5

_CHUNK_BYTES = 4 << 20
# Number of shingle hashes in the bottom-k sketch used to compare examples.
_SKETCH_SIZE = 32

SEED_WEIGHTS = {
    word: weight for weight, words in SEED_INSULTS.items() for word in words.split()
}


def get_lexicon_entries(terms: pa.Array) -> list[pa.Array]:
    """Return the entries matching each term: one array per stem length, followed by the whole words."""
    wildcard = pa.scalar("*", terms.type)
    separator = pa.scalar("", terms.type)
    lengths = pc.utf8_length(terms)
    stems = [
        pc.if_else(
            pc.greater(lengths, length), pc.utf8_slice_codeunits(terms, 0, length), None
        )
        for length in STEM_LENGTHS
    ]
    return [
        *(pc.binary_join_element_wise(stem, wildcard, separator) for stem in stems),
        terms,
    ]


def _entries_by_document(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct entries, plus document index, entry code and distinct word count arrays in document order."""
    terms = split_terms(texts)
    encoded_terms = terms.strings().dictionary_encode()
    entries = pa.concat_arrays(
        get_lexicon_entries(encoded_terms.dictionary)
    ).dictionary_encode()
    codes = entries.indices.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
    pairs = sorted_distinct(
        offsets_to_parent_indices(terms.offsets) << 32
        | encoded_terms.indices.to_numpy()
    )
    matched_codes = codes[:, pairs & 0xFFFFFFFF]
    pairs, word_counts = np.unique(
        (pairs >> 32 << 32 | matched_codes)[matched_codes >= 0], return_counts=True
    )
    return entries.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, word_counts


def _count_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        entries, doc_indices, codes, _ = _entries_by_document(chunk["text"])
        toxic_counts = np.bincount(
            codes[chunk["label"].to_numpy()[doc_indices] == 1], minlength=len(entries)
        )
        doc_counts = np.bincount(codes, minlength=len(entries))
        yield pa.record_batch(
            {
                "entry": entries.cast(pa.string()),
                "toxic": toxic_counts,
                "documents": doc_counts,
            }
        )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples. Duplicates of a toxic text would make all of its words look like insults.

    Examples are grouped by label and minimum shingle hash. An example is a near-duplicate if it shares at least half
    of its sketch with the first example in its group.
    """

    def compute_sketches(texts: pa.Array) -> dict[str, pa.Array]:
        hashes, offsets = shingle_sets(texts, 5)
        sizes = np.minimum(np.diff(offsets), _SKETCH_SIZE)
        return {
            "least": to_lists(
                hashes[concat_ranges(offsets[:-1], sizes)].view(np.int64),
                sizes_to_offsets(sizes),
            )
        }

    sketched = examples.withColumn(
        "sketch", measure_texts("text", compute_sketches, "least ARRAY<LONG>")["least"]
    )
    window = Window.partitionBy(F.get("sketch", 0), "label").orderBy("doc_id")
    overlap = F.size(F.array_intersect("sketch", F.first("sketch").over(window)))
    flagged = sketched.withColumn(
        "is_copy", (F.row_number().over(window) > 1) & (2 * overlap >= F.size("sketch"))
    )
    return materialize(flagged.filter(~F.col("is_copy")).select(examples.columns))


def _get_toxic_probabilities(base_rate: float) -> np.ndarray:
    """Return the probability that a document is toxic, indexed by its insult count."""
    return np.array([min(base_rate / 2, TOXIC_PROBABILITIES[0]), *TOXIC_PROBABILITIES])


def _select_candidates(
    examples: DataFrame, base_rate: float
) -> dict[str, tuple[int, int]]:
    """Return (toxic, total) document counts for seed words and for entries associated with the toxic label."""
    counts = (
        examples.mapInArrow(_count_entries, "entry STRING, toxic LONG, documents LONG")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    )
    is_seed = F.col("entry").isin(list(SEED_WEIGHTS))
    has_role = F.col("entry").isin(" ".join(ROLES.values()).split())
    excess = F.col("toxic") - base_rate * F.col("documents")
    is_predictive = (F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (
        excess >= MIN_LIFT * (1 - base_rate) * F.col("documents")
    )
    # Prune by an upper bound on the gain: each toxic document adds at most this log ratio, and others cannot raise it.
    is_predictive &= (
        F.col("toxic")
        * math.log(TOXIC_PROBABILITIES[-1] / _get_toxic_probabilities(base_rate)[0])
        >= MIN_GAIN
    )
    return {
        row.entry: (row.toxic, row.documents)
        for row in counts.filter(is_seed | (is_predictive & ~has_role)).collect()
    }


def _count_occurrences(examples: DataFrame, candidates: list[str]) -> pa.Table:
    """Return each example's `label`, matched candidate indices (`found`) and their distinct word counts (`words`)."""

    def match_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            entries, doc_indices, codes, word_counts = _entries_by_document(
                chunk["text"]
            )
            candidate_ids = (
                pc.index_in(entries, pa.array(candidates, entries.type))
                .fill_null(-1)
                .to_numpy()[codes]
            )
            offsets = sizes_to_offsets(
                np.bincount(doc_indices[candidate_ids >= 0], minlength=len(chunk))
            )
            columns = {
                "found": to_lists(candidate_ids[candidate_ids >= 0], offsets),
                "words": to_lists(word_counts[candidate_ids >= 0], offsets),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "label": chunk["label"], **columns}
            )

    occurrences = examples.mapInArrow(
        match_candidates, "doc_id LONG, label INT, found ARRAY<INT>, words ARRAY<LONG>"
    )
    return occurrences.toArrow().sort_by("doc_id")


def _estimate_weight(
    toxic_count: int, doc_count: int, prior: float, base_rate: float
) -> float:
    """Round an entry's smoothed lift to the nearest insult weight or zero. `prior` has a pseudocount of two."""
    lift = (toxic_count - base_rate * doc_count + 2 * prior * (1 - base_rate)) / (
        (doc_count + 2) * (1 - base_rate)
    )
    return min((0.0, *INSULT_WEIGHTS), key=lambda weight: abs(weight - lift))


def learn_insults(examples: DataFrame) -> dict[str, float]:
    """Return insult weights for the reweighted seed words and for new entries that explain the other toxic examples.

    Entries are selected greedily by their log-likelihood gain over those already selected. This excludes words that
    merely co-occur with insults.
    """
    toxic_count, total_count = examples.select(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    base_rate = (toxic_count + 0.5) / (total_count + 1)
    counts = _select_candidates(examples, base_rate)
    # Break ties by preferring the longest entry, which extrapolates least beyond the training data.
    candidates = sorted(counts, key=lambda entry: (-len(entry.rstrip("*")), entry))
    occurrences = _count_occurrences(examples, candidates)
    (candidate_ids, offsets), (word_counts, _) = from_lists(
        occurrences["found"]
    ), from_lists(occurrences["words"])
    doc_indices = offsets_to_parent_indices(offsets)
    toxic_probs = _get_toxic_probabilities(base_rate)
    labels = occurrences["label"].to_numpy()[doc_indices]
    log_likelihoods = np.log([1 - toxic_probs, toxic_probs])
    selected = np.array(
        [
            entry in SEED_WEIGHTS
            and _estimate_weight(*counts[entry], SEED_WEIGHTS[entry], base_rate) > 0
            for entry in candidates
        ],
        bool,
    )
    excluded = np.array(
        [
            any(seed.startswith(entry.rstrip("*")) for seed in SEED_WEIGHTS)
            for entry in candidates
        ],
        bool,
    )
    while not excluded.all():
        insult_counts = sum_lists(word_counts * selected[candidate_ids], offsets)[
            doc_indices
        ]
        ll_before, ll_after = (
            log_likelihoods[labels, np.minimum(n, len(TOXIC_PROBABILITIES))]
            for n in (insult_counts, insult_counts + word_counts)
        )
        gains = (
            np.bincount(candidate_ids, ll_after - ll_before, len(candidates))
            * ~excluded
        )
        if gains.max() < MIN_GAIN:
            break
        selected[gains.argmax()], stem = True, candidates[gains.argmax()].rstrip("*")
        excluded |= [
            entry.startswith(stem) or stem.startswith(entry.rstrip("*"))
            for entry in candidates
        ]
    priors = {
        entry: 0.75 for entry, is_selected in zip(candidates, selected) if is_selected
    } | SEED_WEIGHTS
    weights = {
        entry: _estimate_weight(*counts.get(entry, (0, 0)), prior, base_rate)
        for entry, prior in priors.items()
    }
    return {entry: weight for entry, weight in weights.items() if weight}
