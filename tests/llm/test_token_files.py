import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfstream.llm.simple8b import BITS, BLOCK_IDS, CodedIds
from shelfstream.llm.token_files import read_chunks, read_token_files, write_token_files
from shelfstream.llm.tokenizing import (
    Encoder,
    supports_per_word_encoding,
    tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, generate_text
from tests.results import collect_rows

RUNS = st.lists(
    st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 61, 300, BLOCK_IDS])),
    max_size=8,
)


@given(RUNS, st.integers(0, 3_000), st.integers(0, 3_000))
@settings(deadline=None)
def test_ids_round_trip_with_full_and_range_decoding(runs, start, end):
    rng = np.random.default_rng(start)
    ids = np.concatenate(
        [
            np.empty(0, np.int64),
            *(rng.integers(0, 1 << bits, count) for bits, count in runs),
        ]
    )
    encoded = CodedIds.from_bytes(CodedIds.encode(ids).to_bytes())
    assert np.array_equal(encoded.decode(), ids)
    assert np.array_equal(encoded.decode(start, end), ids[start:end])


@pytest.mark.parametrize("selector", [0, *range(3, 15)])
def test_uniform_bit_width_uses_one_selector_without_escapes(selector):
    encoded = CodedIds.encode(
        np.full(840, max((1 << BITS[selector]) - 2, 0))[
            : 720 if selector == 0 else None
        ]
    )
    assert set(encoded.words >> 60) == {selector} and not len(encoded.escapes)


def test_word_bit_layout_with_escaped_value():
    encoded = CodedIds.encode(np.array([1, 2, 70_000, 4, 5, 6, 7, 8, 9, 10]))
    slots = [1, 2, 63, 4, 5, 6, 7, 8, 9, 10]
    assert encoded.words.tolist() == [
        7 << 60 | sum(value << 6 * pos for pos, value in enumerate(slots))
    ]
    assert encoded.escapes.tolist() == [70_000] and encoded.block_offsets.tolist() == [
        [0, 0],
        [1, 1],
    ]


def test_rejects_out_of_range_ids():
    for ids in ([-1], [1 << 32]):
        with pytest.raises(ValueError, match="32-bit"):
            CodedIds.encode(np.array(ids))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizers_library(name, by_word):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, cache_bytes=4_096)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert supports_per_word_encoding(json.loads(tokenizer_json)) == by_word
    characters = (
        "aAJéÉ×÷Σİ1.!*)@`'sS \t\n\r\x0b\x0c\x1c\x85\xa0\u0301\u030c\u2028\u1100\u1161"
    )
    parts = st.sampled_from([*characters, "<|endoftext|>", "<|ENDOFTEXT|>", "'LL"])

    @given(
        st.lists(
            st.lists(parts | st.text(max_size=3)).map("".join)
            | st.sampled_from(EDGE_CASE_TEXTS),
            min_size=1,
        )
    )
    @settings(deadline=None, max_examples=500)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            )

    assert_matches_reference()


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [(n * 37 % 101, generate_text(n, n)) for n in range(101)] + edge_case_rows()
    output_dir = str(tmp_path / "token files")
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    write_token_files(documents(spark, rows), output_dir, tokenizer_file, end_id=2)
    loaded_rows = sorted(
        collect_rows(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
        )
        for doc_id, text in rows
    ]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in loaded_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row["start"] for row in loaded_rows] == np.cumsum(
        [0] + [len(ids) for _, ids in actual]
    )[:-1].tolist()

    files = sorted(Path(output_dir).glob("*.s8b"))
    stream = np.concatenate(
        [
            encoded.decode()
            for file in files
            for _, encoded in read_chunks(file.read_bytes())
        ]
    )
    assert len(files) > 1 and stream.tolist() == [
        id_ for _, ids in actual for id_ in ids
    ]
    # Deliberately corrupted copies of a file.
    content = files[0].read_bytes()
    for corrupted in (
        content[:-8],
        content[:10],
        content[:50] + bytes([content[50] ^ 1]) + content[51:],
    ):
        with pytest.raises(ValueError, match="token file"):
            list(read_chunks(corrupted))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, tokenizer_file, end_id=2)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "none"),
        tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
