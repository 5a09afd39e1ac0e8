"""Vectorised tokenisation, line splitting and hashing for batches of texts, with no per-word Python loop."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    reduce_lists,
)
from shelfstream.llm.runtime import configure_session

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process texts in chunks of about this size so that intermediate arrays fit in the CPU cache.
MAX_CHUNK_BYTES = 1 << 19

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(characters: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between `low` and `high`, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[pos] & _LOW_BYTES.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_block_counts)
    byte_offsets = concat_ranges(1, tail_block_counts) << 3
    tail_hashes = hash_blocks(
        starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
    )
    hashes[long_spans] += reduce_lists(
        np.add, tail_hashes, sizes_to_offsets(tail_block_counts)
    )
    return hashes


@dataclass(frozen=True)
class Spans:
    """Words or lines of a batch of texts, stored as byte ranges into `data`, where each text is newline-terminated."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The offsets that group the spans by text."""
        return np.searchsorted(self.starts, self.text_offsets)

    def offsets_in(self, lines: "Spans") -> np.ndarray:
        """Return the offsets that group the spans by line."""
        return np.append(np.searchsorted(self.starts, lines.starts), len(self.starts))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def code_points(self) -> np.ndarray:
        return pc.utf8_length(self.strings()).to_numpy()

    def lines(self) -> "Spans":
        """Split the underlying texts on newlines, keeping empty lines."""
        return _line_spans(self.data, self.text_offsets)


def _terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", pa.large_string())
    newline = pa.scalar("\n", pa.large_string())
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(empty), empty, newline
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _run_spans(
    data: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
) -> Spans:
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    return Spans(data, text_offsets, boundaries[::2].copy(), boundaries[1::2].copy())


def _line_spans(data: np.ndarray, text_offsets: np.ndarray) -> Spans:
    ends = np.flatnonzero(data == ord("\n"))
    return Spans(data, text_offsets, np.append(0, ends + 1)[:-1], ends)


def split_lines(texts: pa.Array) -> Spans:
    """Split texts on newlines, keeping empty lines. A null text produces one empty line."""
    return _line_spans(*_terminated_bytes(texts))


def split_words(texts: pa.Array, lower: bool = False) -> Spans:
    """Split texts into `WORD_PATTERN` matches, optionally lowercasing ASCII letters. A null text produces no words."""
    data, offsets = _terminated_bytes(pc.ascii_lower(texts) if lower else texts)
    return _run_spans(data, offsets, (data != ord(" ")) & ~between(data, "\t", "\r"))


def split_at_delimiters(texts: pa.Array, delimiters: str) -> tuple[Spans, np.ndarray]:
    """Split texts on spaces, tabs and `delimiters`, lowercasing ASCII letters.

    Returns the words and a mask of those preceded by a delimiter. `delimiters` must be ASCII and include the newline,
    so the first word of each text counts as following a delimiter.
    """
    data, offsets = _terminated_bytes(pc.ascii_lower(texts))
    is_delimiter = byte_class(delimiters)[data]
    words = _run_spans(
        data, offsets, ~is_delimiter & (data != ord(" ")) & (data != ord("\t"))
    )
    follows_delimiter = np.zeros(len(words.starts) + 1, bool)
    follows_delimiter[
        np.searchsorted(words.starts, np.append(0, np.flatnonzero(is_delimiter)))
    ] = True
    return words, follows_delimiter[:-1]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each whole string."""
    data, offsets = _terminated_bytes(strings)
    return span_hashes(data, offsets[:-1], offsets[1:] - 1)


def split_terms(texts: pa.Array) -> Spans:
    """Split texts into lowercase runs of letters and digits in any script. The texts must be valid UTF-8.

    The non-ASCII separators are U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    """
    data, offsets = _terminated_bytes(pc.utf8_lower(texts))
    token_mask = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    latin1_pos = np.flatnonzero(data == 0xC2)
    punct_pos = np.flatnonzero(between(data[:-1], "\xe2", "\xe3") & (data[1:] == 0x80))
    token_mask[
        np.concatenate(
            [latin1_pos, latin1_pos + 1, punct_pos, punct_pos + 1, punct_pos + 2]
        )
    ] = False
    return _run_spans(data, offsets, token_mask)


def _text_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by the byte size of `text`. Individual texts are never split."""
    for batch in batches:
        for chunk in _text_chunk_slices(batch["text"], max_bytes):
            yield batch[chunk]


def measure_texts(
    text: Column | str, measure_fn: Callable[[pa.Array], dict], schema: str
) -> Column:
    """Compute a struct per text with an Arrow UDF. `measure_fn` maps a chunk of texts to one array per field."""
    configure_session(SparkSession.active())

    def measure_batch(texts: pa.Array) -> pa.Array:
        results = [
            measure_fn(texts[chunk])
            for chunk in _text_chunk_slices(texts, MAX_CHUNK_BYTES)
        ]
        return pa.concat_arrays(
            [pa.record_batch(columns).to_struct_array() for columns in results]
        )

    # Mark the UDF nondeterministic, or Spark may evaluate it twice: for a filter on the result and for the output.
    return F.arrow_udf(measure_batch, f"STRUCT<{schema}>").asNondeterministic()(text)
