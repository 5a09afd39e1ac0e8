"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfstream.llm.arrays import from_lists, sizes_to_offsets
from shelfstream.llm.words import Spans, between, span_hashes, split_words

# Per-worker memory budget for the cache of encoded words.
CACHE_BYTES = 32 << 20

_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = ".,!?;:)]*#$%&"
_PLAIN_WORD = "^[a-zß-öø-ÿ]+$"

# A pre-tokenizer rule that drops whitespace and splits where letters end, and normalizers that keep those boundaries.
_SPLIT_RULE = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is known to encode words independently and case-insensitively, with 16-bit ids."""
    pre_tokenizers = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        and pre_tokenizers[:1] == [_SPLIT_RULE]
        and [step["type"] for step in pre_tokenizers[1:]] == ["ByteLevel"]
        and all(
            re.fullmatch("[!-~]+", token["content"])
            for token in definition.get("added_tokens", [])
        )
        and not any(token["normalized"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
        and len(definition["model"]["vocab"]) + len(definition.get("added_tokens", []))
        <= 1 << 16
    )


def _bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an unsliced large string or large binary array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings that give the same ids under per-word encoding but hit the cache more often.

    A to Z are lowercased unless a combining accent may follow. Trailing punctuation is split off after a Latin letter.
    """
    spans = split_words(words)
    data = spans.data
    next_bytes = np.roll(spans.data, -1)
    lowercased = data | (between(data, "A", "Z") & (next_bytes <= 0xC3)) * np.uint8(
        0x20
    )
    split_points = (
        spans.starts
        + pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
    )
    last_bytes = data[split_points - 1] | 0x20
    after_letter = between(last_bytes, "a", "z") | (
        (data[split_points - 2] == 0xC3) & (last_bytes != 0xB7)
    )
    split_points = np.where(after_letter, split_points, spans.ends)
    starts = np.column_stack([spans.starts, split_points])
    ends = np.column_stack([split_points, spans.ends])
    return Spans(lowercased, spans.text_offsets, starts.ravel(), ends.ravel()).strings()


def _encode_each(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode each word as a binary value of packed 16-bit token ids."""
    ids = [np.empty(0, np.uint16)]
    counts = [np.empty(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint16))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    buffers = map(
        pa.py_buffer,
        [2 * sizes_to_offsets(np.concatenate(counts)), np.concatenate(ids)],
    )
    return pa.Array.from_buffers(pa.large_binary(), len(words), [None, *buffers])


class _WordCache:
    """A fixed-size cache mapping words to byte strings. Each word hashes to two candidate slots."""

    def __init__(self, size: int):
        self._slots = np.zeros(size // 16, np.int32)
        self._count = 1
        # Entry n's key starts at offset `_edges[2n]` and its value at `_edges[2n + 1]`. Entry 0 is the empty word.
        self._edges = np.zeros(size // 16, np.int32)
        self._data = np.zeros(size // 2, np.uint8)

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Look up an array of distinct words, computing and caching any missing values."""
        data, offsets = _bytes_and_offsets(words)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        primary, secondary = (np.stack([hashes, hashes >> 32]) % len(self._slots)).view(
            np.int64
        )
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), 2 * self._count, buffers)
        entries = np.full(len(words), -1)
        for candidates in (self._slots[primary], self._slots[secondary]):
            entries = np.where(
                pc.equal(cached.take(2 * candidates), words.cast(pa.binary())),
                candidates,
                entries,
            )
        misses = np.flatnonzero(entries < 0)
        computed = compute(words.take(misses))
        values = pa.concat_arrays(
            [cached.take(2 * np.maximum(entries, 0) + 1).cast(computed.type), computed]
        )
        self._keep(
            words.take(misses),
            computed,
            np.where(self._slots[primary] == 0, primary, secondary)[misses],
        )
        return values.take(
            np.where(
                entries < 0,
                len(words) - 1 + np.cumsum(entries < 0),
                np.arange(len(words)),
            )
        )

    def _keep(self, words: pa.Array, values: pa.Array, slots: np.ndarray) -> None:
        interleaved_idx = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = _bytes_and_offsets(
            pa.concat_arrays([words.cast(values.type), values]).take(interleaved_idx)
        )
        index = 2 * self._count
        start = int(self._edges[2 * self._count])
        if index + len(offsets) > len(self._edges) or start + len(data) > len(
            self._data
        ):
            # Frequent words tend to be cached first, so evict the newest entries.
            self._count -= self._count // 4
            self._slots[self._slots >= self._count] = 0
            return
        (
            self._edges[index : index + len(offsets)],
            self._data[start : start + len(data)],
        ) = (start + offsets, data)
        self._slots[slots] = self._count + np.arange(len(words))
        self._count += len(words)


class Encoder:
    """Encodes full texts without adding special tokens. Each distinct word is encoded once if that is equivalent."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = supports_per_word_encoding(json.loads(definition))
        self._added = [
            token.content.lower().encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = _WordCache(cache_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Null text is treated as empty."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return from_lists(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        words = split_words(texts)
        distinct = words.strings().dictionary_encode()
        data, offsets = _bytes_and_offsets(
            self._encode_words(distinct.dictionary).take(distinct.indices)
        )
        return data.view(np.uint16).astype(np.uint32), offsets[words.offsets] // 2

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as bytes. Skip lowercasing and splitting if any word may contain an added token."""
        lowercased = split_words(words, lower=True).data.tobytes()
        if any(token in lowercased for token in self._added):
            return self._cache.get(words, partial(_encode_each, self._tokenizer))
        parts = _split_trailing_punctuation(words).dictionary_encode()
        encoded = self._cache.get(parts.dictionary, self._encode_parts)
        indices = parts.indices.to_numpy()
        separator = pa.scalar(b"", encoded.type)
        return pc.binary_join_element_wise(
            encoded.take(indices[::2]), encoded.take(indices[1::2]), separator
        )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(parts, _PLAIN_WORD))
        plain_ids = _encode_each(self._bare, parts.filter(is_plain))
        other_ids = _encode_each(self._tokenizer, parts.filter(~is_plain))
        return pa.concat_arrays([other_ids, plain_ids]).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    @cached_property
    def _bare(self) -> Tokenizer:
        """The tokenizer without normalization and splitting, which are no-ops for words matching `_PLAIN_WORD`."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = self._tokenizer.pre_tokenizer[1]
        return tokenizer


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, cached across tasks. Parallelism is off because a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)
