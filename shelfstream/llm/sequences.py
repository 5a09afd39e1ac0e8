"""NumPy helpers for short symbol sequences stored as matrix rows. Symbols are positive integers; 0 is padding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode_symbols(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode words, returning their 1-based symbol ids and the vocabulary sorted in byte order."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    symbols = np.empty(len(order), np.int32)
    symbols[order] = np.arange(1, len(order) + 1)
    return symbols[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def extract_windows(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    width: int,
    step: int = 1,
) -> np.ndarray:
    """Return one zero-padded row of symbols for each start and length. A `step` of -1 reads backwards."""
    rows = np.zeros((len(starts), width), symbols.dtype)
    for column in range(min(width, lengths.max(initial=0))):
        rows[:, column] = symbols.take(starts + step * column, mode="clip") * (
            column < lengths
        )
    return rows


def row_keys(rows: np.ndarray) -> np.ndarray:
    """Encode each row as a byte-string sort key that preserves lexicographic order."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically."""
    bits_per_symbol = int(rows.max(initial=1)).bit_length()
    if bits_per_symbol * rows.shape[1] > 63:
        return np.argsort(row_keys(rows))
    packed = np.zeros(len(rows), np.int64)
    for column in rows.T:
        packed = packed << bits_per_symbol | column
    return np.argsort(packed)


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of adjacent rows."""
    mismatches = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    mismatches[:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)
