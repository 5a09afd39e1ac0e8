"""Repetition filters based on the fraction of a document covered by duplicate n-grams and lines.

The default thresholds are those published with the Gopher models (Rae et al. 2021, table A1).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.arrays import (
    GOLDEN_GAMMA,
    is_repeated,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    is_duplicate,
    safe_divide,
    sum_lists,
)
from shelfstream.llm.runtime import select_texts
from shelfstream.llm.words import Spans, byte_class, measure_texts, split_words

_SYMBOLS = byte_class("#*$%&|<>")

# `n_repeat_words` counts the words in repeated n-grams of this length.
WINDOW = 3


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must satisfy to pass the repetition filter."""

    ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )
    line_share: float = 0.30
    line_coverage: float = 0.20
    min_words: int = 50
    repeat_words_percent: int = 50


def _find_repeated_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length from 2 to `max_length` with the start positions of n-grams that repeat within their text.

    Each iteration extends the rolling hashes by one word, only at positions where the shorter n-gram was repeated.
    """
    text_indices = offsets_to_parent_indices(offsets)
    starts = np.arange(len(hashes))
    text_ends = offsets[text_indices + 1]
    ngram_hashes = mix64(text_indices) + hashes
    for length in range(2, max_length + 1):
        in_bounds = starts + length <= text_ends
        starts = starts[in_bounds]
        text_ends = text_ends[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_GAMMA + hashes[starts + length - 1]
        )
        repeated = is_repeated(ngram_hashes)
        starts = starts[repeated]
        text_ends = text_ends[repeated]
        ngram_hashes = ngram_hashes[repeated]
        yield length, starts


def _covered_weight(
    starts: np.ndarray, length: int, cum_weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the weights of the words covered by at least one n-gram, per text.

    Each n-gram is truncated at the start of the next to avoid double counting.
    """
    ends = starts + np.minimum(length, np.diff(starts, append=offsets[-1]))
    return sum_lists(
        cum_weights[ends] - cum_weights[starts], np.searchsorted(starts, offsets)
    )


def _line_metrics(words: Spans, cum_chars: np.ndarray) -> dict[str, np.ndarray]:
    lines = words.lines()
    offsets = lines.offsets
    line_chars = np.diff(cum_chars[words.offsets_in(lines)])
    is_dup_line = is_duplicate(
        mix64(offsets_to_parent_indices(offsets)) + lines.hashes()
    ) & (line_chars > 0)
    dup_counts = sum_lists(is_dup_line, offsets)
    return {
        "n_dup_lines": dup_counts,
        "line_share": safe_divide(dup_counts, sum_lists(line_chars > 0, offsets)),
        "line_coverage": safe_divide(
            sum_lists(line_chars * is_dup_line, offsets), sum_lists(line_chars, offsets)
        ),
    }


def _compute_metrics(texts: pa.Array, lengths: list[int]) -> dict[str, np.ndarray]:
    words = split_words(texts)
    offsets = words.offsets
    cum_chars = sizes_to_offsets(words.code_points())
    word_chars = np.diff(cum_chars[offsets])
    repeat_starts = dict(
        _find_repeated_ngrams(words.hashes(), offsets, max([WINDOW, *lengths]))
    )
    return {
        "n_words": np.diff(offsets),
        "word_chars": word_chars,
        "n_symbols": sum_lists(_SYMBOLS[words.data], words.text_offsets),
        "n_repeat_words": _covered_weight(
            repeat_starts[WINDOW], WINDOW, np.arange(len(cum_chars)), offsets
        ),
        **_line_metrics(words, cum_chars),
        **{
            f"coverage_{n}": safe_divide(
                _covered_weight(repeat_starts[n], n, cum_chars, offsets), word_chars
            )
            for n in lengths
        },
    }


def repetition_metrics(text: Column | str, lengths: list[int]) -> Column:
    """Return a struct column of the metrics described in `check_repetition` for the given n-gram lengths."""
    if any(length < 2 for length in lengths):
        raise ValueError("an n-gram has at least two words")
    count_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_repeat_words",
        "n_dup_lines",
    ]
    ratio_names = [
        "line_share",
        "line_coverage",
        *(f"coverage_{length}" for length in lengths),
    ]
    fields = [f"{name} LONG" for name in count_names] + [
        f"{name} DOUBLE" for name in ratio_names
    ]
    return measure_texts(
        text, partial(_compute_metrics, lengths=lengths), ", ".join(fields)
    )


def check_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics and flag the documents to keep, in a single pass with no shuffle.

    Returns `doc_id` and:
    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in repeated trigrams, including the first occurrence;
    - `base_failed`: whether the document has too few words, or too many of them in repeated trigrams;
    - `kept`: whether the base check passes and none of the ratios below exceeds its threshold;
    - `broken_rules`: the names of the ratios that exceed their thresholds;
    - `line_share` and `line_coverage`: duplicate lines as a fraction of lines and of word characters;
    - `coverage_N`: the fraction of word characters in repeated N-grams.

    Produces one row per input row, including rows with null or duplicate ids. Null or empty text has counts of 0
    and fails the minimum word count. Texts are never truncated. Empty input produces empty output.
    """
    thresholds = {
        "line_share": limits.line_share,
        "line_coverage": limits.line_coverage,
    }
    thresholds |= {
        f"coverage_{length}": limit for length, limit in limits.ngram_coverage.items()
    }
    metrics = repetition_metrics("text", list(limits.ngram_coverage))
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_words_percent * F.col("n_words")
    )
    violations = F.array_compact(
        F.array(
            *[F.when(F.col(name) > limit, name) for name, limit in thresholds.items()]
        )
    )
    return (
        select_texts(docs)
        .select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & (F.size(violations) == 0)).alias("kept"),
            violations.alias("broken_rules"),
            *thresholds,
        )
    )
