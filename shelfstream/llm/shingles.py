"""Word n-gram (shingle) sets, and signatures for set-similarity joins with no false negatives."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfstream.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    reduce_lists,
    sort_and_deduplicate_lists,
)
from shelfstream.llm.frequencies import LEVELS_PER_DOUBLING
from shelfstream.llm.words import split_words

# An element's contribution to its segment's rarity, indexed by frequency level. Roughly proportional to 1 / count.
_RARITY = np.ceil(2.0 ** (20 - np.arange(256) / LEVELS_PER_DOUBLING)).astype(np.int64)


def as_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to an exact fraction to avoid rounding errors in comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold lies above 0 and at most at 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles, after ASCII lowercasing, and the per-text offsets.

    A text with fewer than `width` words produces a single shingle of all its words. A text with no words produces none.
    """
    words = split_words(texts, lower=True)
    word_counts = np.diff(words.offsets)
    padded_offsets = sizes_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    ngram_hashes = padded_hashes[: padded_offsets[-1]].copy()
    for shift in range(1, width):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += padded_hashes[shift : shift + len(ngram_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        ngram_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), sizes_to_offsets(shingle_counts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, sorted by hash so that all texts share one global ordering."""
    return sort_and_deduplicate_lists(*shingle_hashes(texts, width))


def _max_symmetric_difference(
    size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the maximum symmetric difference of two sets that meet the threshold, given the smaller set's size."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def signatures(
    elements: np.ndarray,
    offsets: np.ndarray,
    freq_levels: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute signatures for each set, such that any two non-empty sets that meet the threshold share at least one.

    The hash space is partitioned into equal ranges, splitting each sorted set into segments. Sets that differ in d
    elements differ in at most d segments, so under a common ranking they share one of their first d + 1 segments.
    Segments are ranked rarest first, using `freq_levels`, which keeps boilerplate out of the signatures. The segment
    count depends on the smaller set's power-of-two size class, so a set emits signatures for every applicable class.
    """
    sizes = np.diff(offsets)
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    hashes = [np.empty(0, np.uint64)]
    set_ids = [np.empty(0, np.int64)]
    for size_class in range(int(sizes.max(initial=0)).bit_length()):
        min_size = 1 << size_class
        max_size = (2 << size_class) - 1
        eligible_ids = np.flatnonzero(
            (sizes >= min_size) & (min_match_sizes <= max_size)
        )
        num_segments = 2 * _max_symmetric_difference(max_size, threshold) + 1
        indices = concat_ranges(offsets[eligible_ids], sizes[eligible_ids])
        segment_ids = ((elements[indices] >> 32) * num_segments >> 32).astype(np.int64)
        segment_ids += np.repeat(
            np.arange(len(eligible_ids)) * num_segments, sizes[eligible_ids]
        )
        segment_offsets = sizes_to_offsets(
            np.bincount(segment_ids, minlength=len(eligible_ids) * num_segments)
        )
        segment_hashes = reduce_lists(
            np.add, elements[indices], segment_offsets
        ).reshape(-1, num_segments)
        rarities = reduce_lists(
            np.add, _RARITY[freq_levels[indices]], segment_offsets
        ).reshape(-1, num_segments)
        ranking = np.argsort(-rarities, axis=1, kind="stable")
        prefix_lengths = (
            _max_symmetric_difference(
                np.minimum(sizes[eligible_ids], max_size), threshold
            )
            + 1
        )
        rows = np.repeat(np.arange(len(eligible_ids)), prefix_lengths)
        prefix_segments = ranking[rows, concat_ranges(0, prefix_lengths)]
        hashes.append(
            mix64(
                segment_hashes[rows, prefix_segments]
                + mix64(prefix_segments << 6 | size_class)
            )
        )
        set_ids.append(eligible_ids[rows])
    set_ids = np.concatenate(set_ids)
    return np.concatenate(hashes)[np.argsort(set_ids, kind="stable")], sizes_to_offsets(
        np.bincount(set_ids, None, len(sizes))
    )
