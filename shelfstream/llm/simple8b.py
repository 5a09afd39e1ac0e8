"""Simple-8b encoding (Anh and Moffat 2010) of unsigned 32-bit ids, with escapes and block offsets.

The top four bits of a 64-bit word select how its other 60 are divided into equal slots, filled from the low bits up.
In slots of `ESCAPE_BITS` or more, all ones is an escape marker: the id is the next entry of a separate list, so one
large id does not force wide slots on its neighbours. No word spans two blocks of `BLOCK_IDS` ids. The offsets of each
block's first word and first escape are stored, so any range of ids can be decoded independently.
"""

import struct
from dataclasses import dataclass

import numpy as np

from shelfstream.llm.arrays import sizes_to_offsets

# Ids per word and bits per id, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE_BITS = 2
BLOCK_IDS = 960

_HEADER = struct.Struct("<QQQ")


def _escape_marker(selector: int) -> int | None:
    """Return the selector's escape marker, if any. It is also the smallest id that must be escaped."""
    return (
        (1 << int(BITS[selector])) - 1 if ESCAPE_BITS <= BITS[selector] <= 32 else None
    )


def _window_sums(flags: np.ndarray, size: int) -> np.ndarray:
    """Count the set flags in each full sliding window of length `size`, in O(log size) steps."""
    if size == 1:
        return flags.view(np.uint8)
    half_sums = _window_sums(flags, size // 2)
    sums = half_sums[: -(size // 2)] + half_sums[size // 2 :]
    return sums[:-1] + flags[size - 1 :] if size % 2 else sums


def _best_selectors(ids: np.ndarray) -> np.ndarray:
    """Choose the selector with the fewest bits per id for a word starting at each id, allowing at most one escape."""
    count = len(ids)
    padded = np.append(ids, np.zeros(SLOTS[0], np.uint32))
    ids_left = np.resize(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), count)
    ids_left[count - count % BLOCK_IDS :] -= -count % BLOCK_IDS
    candidates = [
        (s, escapes)
        for s in range(len(SLOTS))
        for escapes in range(1 + (_escape_marker(s) is not None))
    ]
    candidates.sort(
        key=lambda candidate: (
            -(64 + 32 * candidate[1]) / SLOTS[candidate[0]],
            -candidate[1],
        )
    )
    best = np.zeros(count, np.uint8)
    for selector, slots in enumerate(SLOTS.tolist()):
        overflows = _window_sums(
            padded >= (_escape_marker(selector) or 1 << int(BITS[selector])), slots
        )[:count]
        for i, (candidate_selector, escapes) in enumerate(candidates):
            if candidate_selector == selector:
                np.maximum(
                    best,
                    ((overflows == escapes) & (ids_left >= slots)).view(np.uint8)
                    * np.uint8(i),
                    out=best,
                )
    return np.array([selector for selector, _ in candidates], np.uint8)[best]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class CodedIds:
    """An encoded sequence of ids. `block_offsets` has one (word, escape) row per block, plus one for the end."""

    count: int
    block_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray) -> "CodedIds":
        if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << 32:
            raise ValueError("ids must be unsigned 32-bit integers")
        ids = ids.astype(np.uint32, copy=False)
        best_selectors = _best_selectors(ids)
        starts = _word_starts(best_selectors)
        selectors = best_selectors[starts]
        words = selectors.astype("<u8") << 60
        escaped = np.zeros(len(ids), bool)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            marker = _escape_marker(selector)
            positions = starts[word_indices] + np.arange(SLOTS[selector])[:, None]
            values = ids[positions]
            if marker is not None:
                escaped[positions[values >= marker]] = True
                values = np.minimum(values, marker)
            shifts = (np.arange(SLOTS[selector]) * BITS[selector]).astype(np.uint64)[
                :, None
            ]
            words[word_indices] |= np.bitwise_or.reduce(values << shifts)
        bounds = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
        offsets = np.column_stack(
            [
                np.searchsorted(starts, bounds),
                np.searchsorted(np.flatnonzero(escaped), bounds),
            ]
        )
        return cls(len(ids), offsets.astype("<u4"), words, ids[escaped].astype("<u4"))

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the ids in `[start, end)`, reading only their blocks and batching words by selector."""
        end = self.count if end is None else min(end, self.count)
        first_block = min(start, end) // BLOCK_IDS
        (start_word, start_escape), (end_word, end_escape) = self.block_offsets[
            [first_block, -(-end // BLOCK_IDS)]
        ]
        words = self.words[start_word:end_word]
        selectors = (words >> 60).astype(np.uint8)
        offsets = sizes_to_offsets(SLOTS[selectors])
        ids = np.empty(offsets[-1], "<u4")
        escaped = np.zeros(offsets[-1], bool)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            marker = _escape_marker(selector)
            positions = offsets[word_indices] + np.arange(SLOTS[selector])[:, None]
            shifts = (np.arange(SLOTS[selector]) * BITS[selector]).astype(np.uint64)[
                :, None
            ]
            ids[positions] = values = (words[word_indices] >> shifts) & (
                (1 << int(BITS[selector])) - 1
            )
            if marker is not None:
                escaped[positions[values == marker]] = True
        ids[escaped] = self.escapes[start_escape:end_escape]
        return ids[start - first_block * BLOCK_IDS : end - first_block * BLOCK_IDS]

    def to_bytes(self) -> bytes:
        """Serialize the id, word and escape counts, followed by the three arrays. All values are little-endian."""
        header = _HEADER.pack(self.count, len(self.words), len(self.escapes))
        return b"".join(
            [
                header,
                self.block_offsets.tobytes(),
                self.words.tobytes(),
                self.escapes.tobytes(),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> "CodedIds":
        count, word_count, escape_count = _HEADER.unpack_from(data)
        offsets = np.frombuffer(
            data, "<u4", 2 * (-(-count // BLOCK_IDS) + 1), _HEADER.size
        )
        words = np.frombuffer(data, "<u8", word_count, _HEADER.size + offsets.nbytes)
        escapes = np.frombuffer(
            data, "<u4", escape_count, _HEADER.size + offsets.nbytes + words.nbytes
        )
        return cls(count, offsets.reshape(-1, 2), words, escapes)
