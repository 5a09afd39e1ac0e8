"""Filters for an exact set-similarity join: the prefix, length and positional filters of PPJoin (Xiao et al. 2008), and
the bitmap filter of Sandes, Teodoro and Melo (2020). None of them rejects a pair that meets the threshold.

A posting holds one token from a line's prefix and the line metadata that the filters need.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from shelfstream.llm.arrays import sizes_to_offsets, slice_by_size, concat_ranges

# Bitmap widths in 64-bit words. Each line uses the smallest width with at least as many bits as it has tokens.
BITMAP_WIDTHS = (1, 2, 4, 8, 16, 32, 64)

_PAIRS_AT_ONCE = 1 << 18


def posting_dtype(width: int) -> np.dtype:
    """Return the posting dtype. Flags mark allowed pair roles: `indexed` (shorter), `asking` (later), `answering` (earlier)."""
    int_fields = [
        ("token", "<u4"),
        ("doc_id", "<i8"),
        ("line", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
    ]
    return np.dtype(
        [
            *int_fields,
            ("indexed", "?"),
            ("asking", "?"),
            ("answering", "?"),
            ("bitmap", "<u8", (width,)),
        ]
    )


def _ceil_fraction(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-sizes.astype(np.int64) * share.numerator // share.denominator)


def min_match_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return _ceil_fraction(sizes, threshold)


def probe_prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix lengths that guarantee a shared token with any similar set."""
    return sizes - _ceil_fraction(sizes, threshold) + 1


def index_prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix lengths that guarantee a shared token with any similar set of equal or greater size."""
    return sizes - _ceil_fraction(sizes, 2 * threshold / (1 + threshold)) + 1


def bitmap_widths(sizes: np.ndarray) -> np.ndarray:
    return np.take(
        BITMAP_WIDTHS, np.searchsorted(64 * np.array(BITMAP_WIDTHS), sizes), mode="clip"
    )


def build_bitmaps(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a bitmap per set by flipping one bit per token. Hamming distance is a lower bound on differing tokens."""
    sizes = np.diff(offsets)
    widths = bitmap_widths(sizes)
    word_offsets = sizes_to_offsets(widths)
    word_indices = np.repeat(word_offsets[:-1], sizes) + (
        (hashes >> 6).view(np.int64) & np.repeat(widths - 1, sizes)
    )
    words = np.zeros(word_offsets[-1], np.uint64)
    np.bitwise_xor.at(words, word_indices, 1 << (hashes & 63))
    return words, word_offsets


def fold_bitmaps(
    words: np.ndarray, starts: np.ndarray, widths: np.ndarray, width: int
) -> np.ndarray:
    """XOR-fold bitmaps down to `width` words, returning one matrix row per bitmap."""
    segments = words[concat_ranges(starts, widths)].reshape(-1, width)
    return np.bitwise_xor.reduceat(segments, sizes_to_offsets(widths // width)[:-1])


def iter_candidate_pairs(
    postings: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of posting pairs that pass all filters, as (later indices, earlier indices, Hamming distances)."""
    columns = {
        name: np.ascontiguousarray(postings[name]) for name in postings.dtype.names
    }
    doc_id = columns["doc_id"]
    line = columns["line"]
    size = columns["size"]
    is_query = columns["asking"]
    suffix_size = size - columns["position"]
    keys = columns["token"].astype(np.int64) << 31 | size
    order = np.argsort(keys)
    for is_probe, is_indexed in (
        (is_query, columns["indexed"]),
        (~is_query, columns["indexed"] & is_query),
    ):
        probes = order[is_probe[order]]
        index = order[is_indexed[order]]
        # Prefix and length filters: same token, with a size between the minimum match size and the probe's size.
        starts = np.searchsorted(
            keys[index],
            keys[probes] - size[probes] + min_match_sizes(size[probes], threshold),
        )
        counts = np.searchsorted(keys[index], keys[probes], "right") - starts
        for batch in slice_by_size(counts, _PAIRS_AT_ONCE):
            longer, shorter = (
                np.repeat(probes[batch], counts[batch]),
                index[concat_ranges(starts[batch], counts[batch])],
            )
            total_size = size[longer].astype(np.int64) + size[shorter]
            min_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))
            # Positional filter: if this is the first shared token, both suffixes must allow the minimum overlap.
            passing = np.flatnonzero(
                np.minimum(suffix_size[longer], suffix_size[shorter]) >= min_overlap
            )
            longer, shorter, max_distance = (
                longer[passing],
                shorter[passing],
                (total_size - 2 * min_overlap)[passing],
            )
            distance = np.bitwise_count(
                columns["bitmap"][longer] ^ columns["bitmap"][shorter]
            ).sum(axis=1, dtype=np.int64)
            longer, shorter, distance = (
                values[distance <= max_distance]
                for values in (longer, shorter, distance)
            )
            same_doc = doc_id[longer] == doc_id[shorter]
            longer_is_later = np.where(
                same_doc, line[longer] > line[shorter], doc_id[longer] > doc_id[shorter]
            )
            later = np.where(longer_is_later, longer, shorter)
            earlier = np.where(longer_is_later, shorter, longer)
            # Drop self-pairs, and keep one ordering of equal-size pairs, which are generated in both orders.
            is_valid = (
                (longer_is_later | (size[longer] > size[shorter]))
                & is_query[later]
                & columns["answering"][earlier]
            )
            yield later[is_valid], earlier[is_valid], distance[is_valid]
