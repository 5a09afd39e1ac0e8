"""Build fill-in-the-middle (FIM) examples entirely in the JVM, using regular expressions with counted quantifiers.

`regexp_count` counts the units in each text. Each row then gets its own pattern, such as
`(unit{12}+)(unit{30}+)(.*)`, whose single match captures the prefix, middle and suffix. The quantifiers are
possessive, so the matcher keeps no backtracking state and its stack depth is independent of the text length.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.runtime import replace_invalid_utf8, select_texts

# Each pattern has a non-empty match at every position, so consecutive matches cover the entire text.
UNIT_PATTERNS = {
    "code_point": r".",
    "grapheme": r"\X",
    "word": r"\s*+\S++|\s++",
    "line": r"[^\n]*+\n|[^\n]++",
}

# `regexp_count` holds all matches in memory, so count full blocks of this many units first, then the remainder.
_UNITS_PER_BLOCK = 64


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three parts. None may overlap another or itself, or a split could form a spurious one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(left in right for left, right in permutations(tokens, 2))
        pairs = product(tokens, repeat=2)
        if is_nested or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        ):
            raise ValueError(f"the sentinels {tokens} overlap")


SENTINELS = Sentinels()


def _count_units(text: Column, unit: str) -> Column:
    block_pattern = f"(?:{unit}){{{_UNITS_PER_BLOCK}}}+"
    remainder = F.regexp_extract(text, rf"(?s)\A(?:{block_pattern})*+(.*+)", 1)
    num_blocks = F.regexp_count(text, F.lit(rf"(?s)\G{block_pattern}")).cast("long")
    return num_blocks * _UNITS_PER_BLOCK + F.regexp_count(
        remainder, F.lit(f"(?s){unit}")
    )


def _extract_digest_uint32(index: int) -> Column:
    """Return the unsigned 32-bit word at `index` in the hex `digest` column."""
    return F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = "code_point",
    seed: int = 1,
    sentinels: Sentinels = SENTINELS,
) -> DataFrame:
    """Split `percent` of the texts at two random positions and move the middle to the end.

    Returns `doc_id`, `n_units`, `form` and the transformed `text` for each row. The form is `psm` (prefix, suffix,
    middle), `spm` or `plain` (unchanged). All randomness derives from the SHA-256 of the seed and the id, so reruns are
    deterministic and changing the seed gives new splits for another epoch. Equal split points give an empty middle.

    Null texts are treated as empty. Texts that are empty or contain a sentinel stay plain. Texts are never truncated,
    and invalid bytes become U+FFFD. Rows with the same id, or a null id, use the same random values but each produce
    their own output row. Other columns are ignored, and empty input gives empty output.
    """
    text = F.col("text")
    n_units = F.col("n_units")
    form = F.col("form")
    digest = F.sha2(
        F.concat(
            F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        ),
        256,
    )
    has_sentinel = (
        text.contains(sentinels.prefix)
        | text.contains(sentinels.suffix)
        | text.contains(sentinels.middle)
    )
    sampled_form = (
        F.when(
            (text == "") | has_sentinel | (_extract_digest_uint32(2) % 100 >= percent),
            "plain",
        )
        .when(_extract_digest_uint32(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    split_points = [_extract_digest_uint32(i) % (n_units + 1) for i in (0, 1)]
    group_template = f"((?:{UNIT_PATTERNS[unit]}){{%d}}+)"
    pattern = F.format_string(
        rf"(?s)\A{group_template}{group_template}(.*+)",
        F.least(*split_points),
        F.abs(split_points[0] - split_points[1]),
    )
    prefix, suffix, middle = (
        token.replace("\\", r"\\").replace("$", r"\$") for token in astuple(sentinels)
    )
    replacement = F.when(form == "psm", f"{prefix}$1{suffix}$3{middle}$2").otherwise(
        f"{suffix}$3{prefix}$1{middle}$2"
    )
    fim_text = F.when(form == "plain", text).otherwise(
        F.regexp_replace(text, pattern, replacement)
    )
    return (
        replace_invalid_utf8(select_texts(docs))
        .withColumns(
            {"n_units": _count_units(text, UNIT_PATTERNS[unit]), "digest": digest}
        )
        .withColumn("form", sampled_form)
        .select("doc_id", "n_units", "form", fim_text.alias("text"))
    )


def with_parts(examples: DataFrame, sentinels: Sentinels = SENTINELS) -> DataFrame:
    """Invert `fill_in_middle` using only the `text` and `form` columns.

    Adds `prefix`, `middle` and `suffix` (null for plain rows) and `restored` (the original text).
    """
    text, form = F.col("text"), F.col("form")

    def extract_between(start: str, end: str) -> Column:
        return F.split_part(
            F.split_part(text, F.lit(start), F.lit(2)), F.lit(end), F.lit(1)
        )

    prefix, suffix, middle = astuple(sentinels)
    parts = {
        "prefix": F.when(form == "psm", extract_between(prefix, suffix)).when(
            form == "spm", extract_between(prefix, middle)
        ),
        "middle": F.when(form != "plain", F.split_part(text, F.lit(middle), F.lit(2))),
        "suffix": F.when(form == "psm", extract_between(suffix, middle)).when(
            form == "spm", extract_between(suffix, prefix)
        ),
    }
    return examples.withColumns(parts).withColumn(
        "restored", F.coalesce(F.concat(*parts), text)
    )
