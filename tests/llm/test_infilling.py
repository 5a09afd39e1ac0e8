"""Test fill-in-the-middle examples against a Python slicing reference. All text is synthetic."""

import hashlib
import re
from collections import Counter

import pytest

from shelfstream.llm.infilling import Sentinels, fill_in_middle, with_parts
from tests.llm.corpus import documents, edge_case_rows, generate_text, count_row_tuples

INFILL_EDGE_CASES = [
    "a<P>b",
    "<M",
    "<<S <P P> >",
    "$1 \\2 %d {3}",
    "😀" * 64,
    "é́\r\n \x85" * 43,
    "\n\n",
    "x",
]
SPLITTERS = {
    "code_point": list,
    "word": re.compile(r"\s*\S+|\s+", re.ASCII).findall,
    "line": re.compile(r"[^\n]*\n|[^\n]+").findall,
}


def reference_infill_row(doc_id: int | None, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = SPLITTERS[unit](text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return doc_id, len(units), "plain", text, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:low], units[low:high], units[high:])
    )
    if hash_values[3] % 100 < 20:
        return (
            doc_id,
            len(units),
            "spm",
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            middle,
            text,
        )
    return doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", middle, text


@pytest.mark.parametrize("unit", SPLITTERS)
def test_examples_match_reference_and_round_trip(spark, unit):
    rows = [
        *enumerate(INFILL_EDGE_CASES * 25),
        *edge_case_rows(),
        (7_000, f"{generate_text(1, 300)} 😀\n" * 2_000),
    ]
    examples_df = with_parts(fill_in_middle(documents(spark, rows), unit=unit))
    actual = count_row_tuples(
        examples_df, "doc_id", "n_units", "form", "text", "middle", "restored"
    )
    assert actual == Counter(reference_infill_row(*row, unit) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_preserves_graphemes_and_allows_special_characters_in_sentinels(spark):
    sentinels = Sentinels("[$1]", "[\\]", "[.*]")
    docs_df = documents(spark, list(enumerate(["é" * 70] * 20)))
    for row in with_parts(
        fill_in_middle(docs_df, 100, unit="grapheme", sentinels=sentinels), sentinels
    ).collect():
        assert (
            row.n_units,
            row.restored,
            len(row.prefix) % 2,
            len(row.middle) % 2,
        ) == (70, "é" * 70, 0, 0)


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "m"), ("|p|", "s", "m"), ("", "s", "m"), ("ab", "bc", "d")],
)
def test_rejects_overlapping_sentinels(markers):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*markers)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(spark):
    assert with_parts(fill_in_middle(documents(spark, []))).collect() == []
    plan = (
        fill_in_middle(spark.range(3).selectExpr("id AS doc_id", "'x' AS text"))
        ._jdf.queryExecution()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
