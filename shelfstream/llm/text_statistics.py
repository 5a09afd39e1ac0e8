"""Character, word and line statistics for text in any language with whitespace-delimited words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfstream.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_parent_indices,
    reduce_lists,
    is_duplicate,
    safe_divide,
    sum_lists,
)
from shelfstream.llm.words import Spans, between, byte_class, measure_texts, split_words

STATISTICS = (
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "n_words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeated_pair_share",
    "sentence_end_share",
    "words_per_line",
    "closed_line_share",
    "repeated_line_share",
)

_SYMBOLS = byte_class("#$%&*+<=>@[\\]^_`{|}~")
_SENTENCE_ENDS = byte_class('.!?"')
_SHORT_WORD_LENGTH = 3


def _character_statistics(words: Spans) -> dict[str, np.ndarray]:
    data, offsets = words.data, words.text_offsets
    masks = {
        "upper_case_share": between(data, "A", "Z"),
        "digit_share": between(data, "0", "9"),
        "symbol_share": _SYMBOLS[data],
        "exclamation_share": data == ord("!"),
    }
    counts = {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
        for name, mask in masks.items()
    }
    return {
        name: safe_divide(count, np.diff(offsets) - 1) for name, count in counts.items()
    }


def _word_statistics(words: Spans) -> dict[str, np.ndarray]:
    offsets = words.offsets
    lengths = words.code_points()
    keys = mix64(offsets_to_parent_indices(offsets)) + words.hashes()
    prev_keys = np.roll(keys, 1)
    prev_keys[offsets[offsets < len(keys)]] = 0
    is_letter = between(words.data | 0x20, "a", "z") | (words.data >= 0x80)
    has_letter = reduce_lists(
        np.logical_or, is_letter, np.append(words.starts, len(is_letter))
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return safe_divide(sum_lists(values, offsets), np.diff(offsets))

    return {
        "n_words": np.diff(offsets),
        "mean_word_length": average_over_words(lengths),
        "longest_word": reduce_lists(np.maximum, lengths, offsets),
        "short_word_share": average_over_words(
            (lengths <= _SHORT_WORD_LENGTH) & has_letter
        ),
        "letterless_word_share": average_over_words(~has_letter),
        "distinct_word_share": average_over_words(~is_duplicate(keys)),
        "stutter_share": average_over_words(keys == prev_keys),
        "repeated_pair_share": average_over_words(
            is_duplicate(prev_keys * GOLDEN_GAMMA + keys)
        ),
        "sentence_end_share": average_over_words(
            _SENTENCE_ENDS[words.data[words.ends - 1]]
        ),
    }


def _line_statistics(words: Spans) -> dict[str, np.ndarray]:
    lines = words.lines()
    word_offsets = words.offsets_in(lines)
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    offsets = np.searchsorted(nonblank_lines, lines.offsets)
    last_bytes = words.data[words.ends[word_offsets[nonblank_lines + 1] - 1] - 1]
    is_duplicate_line = is_duplicate(
        mix64(offsets_to_parent_indices(offsets)) + lines.hashes()[nonblank_lines]
    )
    return {
        "words_per_line": safe_divide(np.diff(words.offsets), np.diff(offsets)),
        "closed_line_share": safe_divide(
            sum_lists(_SENTENCE_ENDS[last_bytes], offsets), np.diff(offsets)
        ),
        "repeated_line_share": safe_divide(
            sum_lists(is_duplicate_line, offsets), np.diff(offsets)
        ),
    }


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    stats = (
        _character_statistics(words) | _word_statistics(words) | _line_statistics(words)
    )
    return {name: stats[name].astype(np.float64) for name in STATISTICS}


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of `STATISTICS` computed over the full text. All are 0 for null or empty text."""
    return measure_texts(
        text, _compute_statistics, ", ".join(f"{name} DOUBLE" for name in STATISTICS)
    )
