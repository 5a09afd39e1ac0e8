"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfstream.llm.tables import SCHEMAS
from shelfstream.llm.words import WORD_PATTERN
from tests.results import get_reference_sql

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "score",
    "copies",
    "statistics",
    "line",
    "words",
    "shard",
    "n_rows",
    "col",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "pu",
    "ra",
    "sé",
    "ti",
    "vo",
    "zü",
    "ber",
    "dan",
    "fel",
    "gor",
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no break \x00 😀 ΟΔΟΣ İ é",
    "x" * 5_000,
]


def edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return edge cases: unusual and very long texts, a duplicate row, an ID with two texts, null and extreme IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(901, 30_000)], first_id))
    rows += [(first_id + 50, generate_text(902, 60))] * 2 + [
        (first_id + 51, generate_text(903, 60)),
        (first_id + 51, generate_text(904, 70)),
    ]
    return [
        *rows,
        (None, generate_text(902, 60)),
        (None, None),
        (-(2**63), generate_text(905, 55)),
        (2**63 - 1, generate_text(906, 55)),
    ]


def max_text_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (id, text) or (id, text, source) rows, adding CONFLICTING_COLUMNS."""
    ids, texts, sources = ([(*row, None)[i] for row in rows] for i in range(3))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources, pa.string()),
    }
    columns |= {
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64())
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(document_table(rows)).coalesce(3)


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def count_row_tuples(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def run_reference_sql(query: Callable, data_dir: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB against the tables in a data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(data_dir, f"{name}.parquet").exists():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(get_reference_sql(query)).to_arrow_table().to_pylist()
