"""Phrases whose words occur together far more often than their parts would lead one to expect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.llm.phrase_counts import count_phrases, look_up_counts
from shelfstream.llm.runtime import configure_session, stage_table
from shelfstream.operators.groups import MIN_SALTS, lookup_join, with_salt
from shelfstream.session import get_shuffle_partitions
from shelfstream.sources.scratch import working_folder

UNKNOWN_LANGUAGE = "und"

# The best phrases of so many parts of a language are merged at a time.
_FAN_IN = 16


def _drop_key_prefix(key: str, words: Column | int) -> Column:
    """A key without its first so many words."""
    return F.concat(F.slice(key, 1, 1), F.slice(key, words + 2, F.size(key)))


def _drop_nested_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """If a longer phrase accounts for one inside it, so does one that is just a word longer. Only those are checked."""
    inner = F.explode(
        F.array(F.slice("key", 1, F.size("key") - 1), _drop_key_prefix("key", 1))
    )
    around = (
        candidates.select(inner.alias("key"), "count")
        .groupBy("key")
        .agg(F.max("count").alias("longer"))
    )
    is_nested = 100 * F.col("longer") >= percent * F.col("count")
    return (
        candidates.join(around, "key", "left")
        .filter(~F.coalesce(is_nested, F.lit(False)))
        .drop("longer")
    )


def _explode_splits(candidates: DataFrame) -> DataFrame:
    """Both sides of every cut, each as a `key` to look up."""
    cuts = F.explode(F.sequence(F.lit(1), F.size("key") - 2))
    sides = F.array(
        F.slice("whole", 1, F.col("cut") + 1), _drop_key_prefix("whole", F.col("cut"))
    )
    cut = candidates.select(
        F.col("key").alias("whole"),
        F.col("count").alias("occurrences"),
        cuts.alias("cut"),
    )
    names = [
        F.col("whole")[0].alias("lang"),
        F.array_join(F.slice("whole", 2, F.size("whole")), " ").alias("phrase"),
    ]
    return cut.select(
        *names, "occurrences", "cut", F.posexplode(sides).alias("side", "key")
    )


def _score_weakest_splits(parts: DataFrame, languages: DataFrame) -> DataFrame:
    """The counts are multiplied as decimals of 38 digits, which hold the products of any corpus."""
    sides = {"left_count": 0, "right_count": 1}
    counts = [
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(name)
        for name, side in sides.items()
    ]
    cuts = parts.groupBy("lang", "phrase", "occurrences", "cut").agg(*counts)
    together, total, left, right = (
        F.col(name).cast("decimal(19)")
        for name in ("occurrences", "lang_words", *sides)
    )
    score = F.call_function("div", together * total * 1000, left * right).alias("score")
    return (
        lookup_join(cuts, languages, ["lang"], spread_by="phrase")
        .groupBy("lang", "phrase", "occurrences", "lang_words")
        .agg(F.min(F.struct(score, "cut", *sides)).alias("weakest"))
        .select("lang", "phrase", "occurrences", "lang_words", "weakest.*")
    )


def find_collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, nested_percent: int = 100
) -> DataFrame:
    """Score each language's phrases of 2 to `max_words` words that occur at least `min_count` times.

    Texts are read with A to Z in lower case, and no phrase crosses a line's end or one of `.,;:!?`. A phrase is only
    as strong as its weakest `cut`, the first of them on a tie. There, `score` is 1000 × `occurrences` × `lang_words` /
    (`left_count` × `right_count`), rounded down. A phrase is left out if a longer frequent one around it occurs at
    least `nested_percent` as often. All counts are exact.

    A null text is empty, a null `lang` is `und`, and invalid bytes read as U+FFFD. Texts of any length are read whole.
    Every row counts, repeated or without an id. Other columns are ignored, and no rows give no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a collocation has at least two words and occurs at least once"
        )
    defaults = {"lang": UNKNOWN_LANGUAGE, "text": ""}
    filled = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(default))
        for name, default in defaults.items()
    }
    texts = docs.select(
        "doc_id",
        *[F.make_valid_utf8(value).alias(name) for name, value in filled.items()]
    )
    with working_folder(configure_session(docs.sparkSession)) as folder:
        counts = count_phrases(texts, min_count, max_words, folder)
        languages = (
            counts.filter(F.size("key") == 1)
            .select(F.col("key")[0], "count")
            .toDF("lang", "lang_words")
        )
        candidates = _drop_nested_phrases(
            counts.filter(F.size("key") > 2), nested_percent
        )
        return stage_table(
            _score_weakest_splits(
                look_up_counts(_explode_splits(candidates), counts, max_words, folder),
                languages,
            )
        )


def get_top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Each language's first so many with their `rank`: by score, then occurrences, then the phrase's bytes.

    A language is first thinned in many parts, so no task sorts all of it.
    """

    def leading(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(
            F.desc("score"), F.desc("occurrences"), "phrase"
        )
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).filter(
            F.col("rank") <= per_language
        )

    parts = max(MIN_SALTS, get_shuffle_partitions(collocations.sparkSession))
    while parts > 1:
        collocations = leading(
            with_salt(collocations, "phrase", parts), "lang", "salt"
        ).drop("salt")
        parts //= _FAN_IN
    return leading(collocations, "lang")
