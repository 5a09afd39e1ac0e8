import random
from collections import Counter

import pytest

from shelfstream.llm.repetition import RepetitionLimits, check_repetition
from tests.llm.corpus import documents, edge_case_rows, generate_text, words_of
from tests.results import assert_same_rows, collect_rows


def words_in_repeated_ngrams(words: list[str], n: int) -> list[str]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[pos] for pos in positions]


def reference_repetition_stats(doc_id: int, text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    duplicate_lines = [line for pos, line in enumerate(lines) if line in lines[:pos]]
    word_chars = len("".join(words))
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(words_in_repeated_ngrams(words, 3)),
        "base_failed": len(words) < 50
        or 2 * len(words_in_repeated_ngrams(words, 3)) > len(words),
        "line_share": len(duplicate_lines) / max(len(lines), 1),
        "line_coverage": len("".join(words_of(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        **{
            f"coverage_{n}": len("".join(words_in_repeated_ngrams(words, n)))
            / max(word_chars, 1)
            for n in range(5, 11)
        },
    }


def test_repetition_stats_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["a ", "a ", "bé ", "A\n", "#<|\n", "\n", " \r\n", "a bé a a bé a a\n"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(90)))) for n in range(150)
    ] + edge_case_rows()
    result_df = check_repetition(documents(spark, rows)).drop("kept", "broken_rules")
    assert_same_rows(
        collect_rows(result_df), [reference_repetition_stats(*row) for row in rows]
    )


def test_reports_violated_rules(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 49)),
        (
            3,
            f"{generate_text(2, 200)} {generate_text(3, 30)} {generate_text(4, 40)} {generate_text(3, 30)}",
        ),
        (4, generate_text(5, 100) + "\nmenu" * 3),
    ]
    result = {
        row["doc_id"]: row
        for row in collect_rows(check_repetition(documents(spark, rows)))
    }
    assert [(result[n]["base_failed"], result[n]["kept"]) for n in (1, 2, 3, 4)] == [
        (False, True),
        (True, False),
        (False, False),
        (False, False),
    ]
    assert result[3]["broken_rules"] == [f"coverage_{n}" for n in range(5, 11)]
    assert result[4]["broken_rules"] == ["line_share"]


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert check_repetition(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        check_repetition(documents(spark, []), RepetitionLimits({1: 0.5}))
