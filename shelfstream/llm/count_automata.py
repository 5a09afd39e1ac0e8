"""Count transducers: minimal acyclic automata that output the count of the current prefix for each input word.

A phrase occurs at least as often as any of its extensions, so an arc's weight is an upper bound on all downstream
weights. Words are assigned symbol IDs in byte order, and phrases are rows of these symbols, as in `sequences`.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from shelfstream.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from shelfstream.llm.packed import pack, unpack
from shelfstream.llm.sequences import common_prefix_lengths, row_keys, argsort_rows

ARC_DTYPE = np.dtype([("symbol", np.int32), ("target", np.int32), ("weight", np.int64)])

# Number of sorted phrases added to the builder per batch.
BLOCK_PHRASES = 1 << 15

_SECTION_SIZES = struct.Struct("<4Q")

# Phrases as rows of symbols, and a weight for each.
WeightedPhrases = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose state `i` has `arcs[offsets[i]:offsets[i + 1]]`, sorted by symbol. The start state is last."""

    offsets: np.ndarray
    arcs: np.ndarray

    @property
    def start(self) -> int:
        return len(self.offsets) - 2

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of `states` as (source indices into `states`, arcs)."""
        out_degrees = self.offsets[states + 1] - self.offsets[states]
        return np.repeat(np.arange(len(states)), out_degrees), self.arcs.take(
            concat_ranges(self.offsets[states], out_degrees)
        )

    def to_bytes(self, vocabulary: pa.Array) -> bytes:
        """Serialize and compress the transducer along with the vocabulary words it uses."""
        arcs = self.arcs.copy()
        used_symbols, arcs["symbol"] = np.unique(arcs["symbol"], return_inverse=True)
        words = vocabulary.take(used_symbols - 1)
        lengths = pc.binary_length(words).to_numpy().astype(np.int32)
        compressed_text = zstandard.compress(words.buffers()[2][: lengths.sum()], 1)
        sections = [
            pack(np.diff(self.offsets).astype(np.int32)),
            pack(arcs),
            pack(lengths),
            compressed_text,
        ]
        return b"".join([_SECTION_SIZES.pack(*map(len, sections)), *sections])

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple["Transducer", pa.Array]:
        """Deserialize a transducer and its words. Symbols are indices into those words until it is `relabelled`."""
        section_offsets = (
            sizes_to_offsets(np.array(_SECTION_SIZES.unpack_from(data)))
            + _SECTION_SIZES.size
        )
        out_degrees, arcs, lengths, compressed_text = (
            pa.scalar(data[start:end]) for start, end in pairwise(section_offsets)
        )
        word_offsets = sizes_to_offsets(unpack([lengths], np.int32))
        text = zstandard.decompress(compressed_text.as_buffer())
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(text)
        )
        return (
            cls(
                sizes_to_offsets(unpack([out_degrees], np.int32)),
                unpack([arcs], ARC_DTYPE),
            ),
            words,
        )

    def relabelled(self, symbols: np.ndarray) -> "Transducer":
        """Return a copy with its symbols remapped through `symbols`, which must preserve their order."""
        arcs = self.arcs.copy()
        arcs["symbol"] = symbols[arcs["symbol"]]
        return Transducer(self.offsets, arcs)


class TransducerBuilder:
    """Builds a minimal transducer incrementally from sorted phrases, following Daciuk, Mihov, Watson and Watson (2000).

    Only the states along the latest phrase are open. A state that the input has moved past can gain no more arcs, so
    it is closed: replaced by an equivalent state in the register, or added to it. The full trie is never materialized.
    """

    def __init__(self, width: int, combine: np.ufunc):
        self._combine = combine
        self._register = {b"": 0}
        self._latest = np.zeros((1, width), np.int32)
        self._open = [np.zeros(1, ARC_DTYPE) for _ in range(width)]

    def add(self, phrases: np.ndarray, weights: np.ndarray) -> None:
        """Add sorted phrases, combining each weight into every arc on its path.

        No phrase may sort before the last one added.
        """
        self._extend(
            phrases, weights, common_prefix_lengths(np.vstack([self._latest, phrases]))
        )
        self._latest = phrases[-1:]

    def finish(self) -> Transducer:
        self._extend(np.zeros_like(self._latest), np.zeros(1, np.int64), np.array([-1]))
        out_degrees = (
            np.fromiter(map(len, self._register), np.int64) // ARC_DTYPE.itemsize
        )
        return Transducer(
            sizes_to_offsets(out_degrees),
            np.frombuffer(b"".join(self._register), ARC_DTYPE),
        )

    def _extend(
        self, phrases: np.ndarray, weights: np.ndarray, shared: np.ndarray
    ) -> None:
        targets = 0
        for depth, open_arcs in reversed(list(enumerate(self._open))):
            branch_rows = np.flatnonzero(shared <= depth)
            last_open = len(open_arcs) - 1
            arcs = np.zeros(len(open_arcs) + len(branch_rows), ARC_DTYPE)
            arcs[: len(open_arcs)] = open_arcs
            arcs["symbol"][last_open + 1 :] = phrases[branch_rows, depth]
            weights_with_carry = np.concatenate([open_arcs["weight"][-1:], weights])
            arcs["weight"][last_open:] = self._combine.reduceat(
                weights_with_carry, np.concatenate([[0], branch_rows + 1])
            )
            arcs["target"][last_open:-1] = targets
            offsets = np.concatenate(
                [[0], len(open_arcs) + np.flatnonzero(shared[branch_rows] < depth)]
            )
            targets, self._open[depth] = self._close(arcs, offsets), arcs[offsets[-1] :]

    def _close(self, arcs: np.ndarray, offsets: np.ndarray) -> list[int]:
        has_symbol = arcs["symbol"] != 0
        register = self._register
        data, offsets = (
            arcs.compress(has_symbol).tobytes(),
            sizes_to_offsets(has_symbol)[offsets] * ARC_DTYPE.itemsize,
        )
        return [
            register.setdefault(data[start:end], len(register))
            for start, end in pairwise(offsets.tolist())
        ]


def build(
    phrases: np.ndarray, weights: np.ndarray, combine: np.ufunc = np.add
) -> Transducer:
    """Build a minimal transducer from sorted phrases. Each arc combines the weights of the phrases that traverse it."""
    builder = TransducerBuilder(phrases.shape[1], combine)
    for start in range(0, len(phrases), BLOCK_PHRASES):
        builder.add(
            phrases[start : start + BLOCK_PHRASES],
            weights[start : start + BLOCK_PHRASES],
        )
    return builder.finish()


def _extend_phrases(
    phrases: np.ndarray, parents: np.ndarray, depth: int, symbols: np.ndarray
) -> np.ndarray:
    extended = phrases[parents]
    extended[:, depth] = symbols
    return extended


def _sort_phrases(levels: list[WeightedPhrases]) -> WeightedPhrases:
    phrases, weights = (np.concatenate(arrays) for arrays in zip(*levels))
    order = argsort_rows(phrases)
    return phrases[order], weights[order]


def union(
    transducers: Sequence[Transducer],
    width: int,
    min_weight: int = 1,
    keep: np.ndarray | None = None,
) -> WeightedPhrases:
    """Return the sorted phrases of all transducers with their summed weights, using subset construction.

    A phrase with a weight below `min_weight` is pruned with its extensions, unless it is a prefix of a row in `keep`.
    """
    state_offsets = sizes_to_offsets(np.array([fst.start + 1 for fst in transducers]))
    arcs = np.concatenate([fst.arcs for fst in transducers])
    arcs["target"] += np.repeat(
        state_offsets[:-1], [len(fst.arcs) for fst in transducers]
    ).astype(np.int32)
    combined = Transducer(
        sizes_to_offsets(np.concatenate([np.diff(fst.offsets) for fst in transducers])),
        arcs,
    )
    states = state_offsets[1:] - 1
    subsets = np.zeros(len(transducers), np.int64)
    phrases = np.zeros((1, width), np.int32)
    levels = []
    for depth in range(width):
        sources, arcs = combined.leaving(states)
        transitions, transition_ids = np.unique(
            subsets[sources] << 32 | arcs["symbol"], return_inverse=True
        )
        weights = np.zeros(len(transitions), np.int64)
        np.add.at(weights, transition_ids, arcs["weight"])
        phrases = _extend_phrases(
            phrases, transitions >> 32, depth, transitions & 0xFFFFFFFF
        )
        phrase_mask = weights >= min_weight
        for row in () if keep is None else keep:
            phrase_mask |= (phrases[:, : depth + 1] == row[: depth + 1]).all(axis=1)
        phrases = phrases[phrase_mask]
        arc_mask = phrase_mask[transition_ids]
        states = arcs["target"][arc_mask]
        subsets = (np.cumsum(phrase_mask) - 1)[transition_ids[arc_mask]]
        levels.append((phrases, weights[phrase_mask]))
    return _sort_phrases(levels)


def to_final_weights(phrases: np.ndarray, weights: np.ndarray) -> WeightedPhrases:
    """Convert the prefix weights of an unpruned union to final weights, keeping the phrases with a positive one.

    Building a transducer from the result reproduces that union.
    """
    lengths = np.count_nonzero(phrases, axis=1)
    child_rows = np.flatnonzero(lengths > 1)
    parents = phrases[child_rows]
    final_weights = weights.copy()
    parents[np.arange(len(child_rows)), lengths[child_rows] - 1] = 0
    np.subtract.at(
        final_weights,
        np.searchsorted(row_keys(phrases), row_keys(parents)),
        weights[child_rows],
    )
    return phrases[final_weights > 0], final_weights[final_weights > 0]


def compose(acceptor: Transducer, counts: Transducer, width: int) -> WeightedPhrases:
    """Return the sorted phrases in both automata, with weights from `counts`. Shared prefixes are traversed once."""
    arc_keys = np.append(
        offsets_to_parent_indices(counts.offsets) << 32 | counts.arcs["symbol"],
        np.iinfo(np.int64).max,
    )
    acceptor_states = np.array([acceptor.start])
    count_states = np.array([counts.start])
    phrases = np.zeros((1, width), np.int32)
    levels = []
    for depth in range(width):
        sources, arcs = acceptor.leaving(acceptor_states)
        lookup_keys = count_states[sources].astype(np.int64) << 32 | arcs["symbol"]
        positions = np.searchsorted(arc_keys, lookup_keys)
        is_match = arc_keys[positions] == lookup_keys
        matches = counts.arcs[positions[is_match]]
        phrases = _extend_phrases(phrases, sources[is_match], depth, matches["symbol"])
        acceptor_states = arcs["target"][is_match]
        count_states = matches["target"]
        levels.append((phrases, matches["weight"]))
    return _sort_phrases(levels)
