import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfstream.llm import rule_fitting
from shelfstream.llm.labelled import sample_labelled_docs
from shelfstream.llm.quality import (
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_quality,
    score_quality,
    train_quality_classifier,
)
from shelfstream.llm.rule_fitting import evaluate_rule, fit_lasso_logistic, sigmoid
from shelfstream.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    count_row_tuples,
    words_of,
)

LABEL_SCHEMA = "doc_id LONG, quality INT"


def example(doc_id: int) -> str:
    """Generate a sample text, deliberately corrupting every third one in one of two ways."""
    text = generate_text(doc_id, 40 + doc_id % 50)
    return (
        text
        if doc_id % 3
        else text.replace(" ", "### ") if doc_id % 2 else f"{text[:20]} " * 12
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
    ]
    docs = documents(spark, [(n, example(n)) for n in range(150)] + edge_case_rows())
    return train_quality_classifier(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_lasso_solution_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((800, 12)) < 0.4
    labels = (
        rng.random(800) < sigmoid(features @ np.array([3, -2] + [0] * 10) - 0.5)
    ).astype(int)
    intercept, weights = fit_lasso_logistic(features, labels, np.full(12, 12.0))
    gradient = (features - features.mean(axis=0)).T @ (
        labels - sigmoid(intercept + features @ weights)
    )
    assert weights[0] > 2 and weights[1] < -1 and np.count_nonzero(weights) <= 4
    assert gradient[weights != 0] == pytest.approx(
        12 * np.sign(weights[weights != 0]), abs=0.05
    )
    assert np.abs(gradient).max() < 12.05


def test_conjunction_is_learned_and_compiled_to_spark_expression(spark):
    features = pd.DataFrame(
        np.random.default_rng(1).random((3_000, 4)), columns=list("abcd")
    )
    labels = ((features.a > 0.3) & (features.b <= 0.6)).to_numpy().astype(int)
    ensemble = fit_rule_ensemble(features[:2_000], labels[:2_000])
    held_out = features[2_000:]
    assert len(ensemble.rules) < 12
    assert [condition[:2] for condition in ensemble.rules[0][0]] == [
        ("a", True),
        ("b", False),
    ]
    expected = sigmoid(
        ensemble.intercept
        + sum(weight * evaluate_rule(rule, held_out) for rule, weight in ensemble.rules)
    )
    actual = (
        spark.createDataFrame(held_out)
        .select(ensemble.probability(F.struct(*"abcd")))
        .toPandas()
        .iloc[:, 0]
    )
    assert actual.to_numpy() == pytest.approx(expected)
    assert np.mean((expected > 0.5) == labels[2_000:]) > 0.99
    assert RuleEnsemble.from_json(ensemble.to_json()) == ensemble


def test_statistics_for_short_and_null_texts(spark):
    docs = documents(spark, [(1, "Go go go 42!\n|\n\n|"), (2, None)])
    stats, null_text_stats = (
        row[0].asDict() for row in docs.select(text_statistics("text")).collect()
    )
    assert set(null_text_stats.values()) == {0.0}
    shares = {
        "upper_case": 1 / 17,
        "digit": 2 / 17,
        "symbol": 2 / 17,
        "exclamation": 1 / 17,
        "short_word": 3 / 6,
    }
    shares |= {
        "letterless_word": 3 / 6,
        "distinct_word": 4 / 6,
        "stutter": 2 / 6,
        "repeated_pair": 0,
    }
    shares |= {"sentence_end": 1 / 6, "closed_line": 1 / 3, "repeated_line": 1 / 3}
    counts = {
        "n_words": 6,
        "mean_word_length": 11 / 6,
        "longest_word": 3,
        "words_per_line": 2,
    }
    assert stats == pytest.approx(
        {f"{name}_share": share for name, share in shares.items()} | counts
    )


def test_classifies_held_out_documents(spark, model):
    scores = score_quality(
        documents(spark, [(n, example(n)) for n in range(200, 290)]), model
    )
    assert count_row_tuples(scores, "doc_id", "predicted") == Counter(
        (n, int(n % 3 > 0)) for n in range(200, 290)
    )


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, model):
    docs = documents(spark, [*edge_case_rows(), (3, example(3))])
    scores = score_quality(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score
    filtered = filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    assert count_row_tuples(filtered, "doc_id", "score") == Counter(
        (row.doc_id, "score") for row in scores if row.predicted
    )
    assert filter_by_quality(documents(spark, []), model).collect() == []


def test_empty_or_single_class_labels_give_intercept_only_model(spark):
    docs = documents(spark, [(n, example(n)) for n in range(10)])
    assert train_quality_classifier(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    ) == RuleEnsemble(0.0)
    positive_only_model = train_quality_classifier(
        docs, spark.createDataFrame([(n, 1) for n in range(10)], LABEL_SCHEMA)
    )
    assert not positive_only_model.rules and positive_only_model.intercept > 2


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n, "text") for n in range(400)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(400)], LABEL_SCHEMA)
    samples = [
        count_row_tuples(sample_labelled_docs(docs, labels_df, "quality", 25), "doc_id")
        for labels_df in (labels, labels.repartition(3))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 25


def reference_statistics(text: str) -> dict[str, float]:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    bigrams = list(zip([None, *words], words))
    words_with_letters = [
        word for word in words if re.search(r"[A-Za-z]|[^\x00-\x7F]", word)
    ]
    char_classes = {
        "upper_case": "[A-Z]",
        "digit": "[0-9]",
        "symbol": r"[#$%&*+<=>@\[\\\]^_`{|}~]",
        "exclamation": "!",
    }
    per_byte = {
        f"{name}_share": len(re.findall(pattern, text))
        for name, pattern in char_classes.items()
    }
    per_word = {
        "mean_word_length": sum(map(len, words)),
        "short_word_share": sum(len(word) <= 3 for word in words_with_letters),
        "letterless_word_share": len(words) - len(words_with_letters),
        "distinct_word_share": len(set(words)),
        "stutter_share": sum(prev_word == word for prev_word, word in bigrams),
        "repeated_pair_share": len(bigrams) - len(set(bigrams)),
        "sentence_end_share": sum(word[-1] in '.!?"' for word in words),
    }
    per_line = {
        "words_per_line": len(words),
        "closed_line_share": sum(words_of(line)[-1][-1] in '.!?"' for line in lines),
        "repeated_line_share": len(lines) - len(set(lines)),
    }
    counts_and_totals = (
        (per_byte, len(text.encode())),
        (per_word, len(words)),
        (per_line, len(lines)),
    )
    shares = {
        name: count / max(total, 1)
        for counts, total in counts_and_totals
        for name, count in counts.items()
    }
    return shares | {
        "n_words": len(words),
        "longest_word": max(map(len, words), default=0),
    }


def test_statistics_and_scores_match_brute_force(spark):
    # All separators except the first two deliberately corrupt the text.
    separators = [" ", "  ", " ### ", " 12 12 ", "!\nBUY NOW\n", "\t\r\n\n"]
    rows = [
        (n, generate_text(n, 20 + n).replace(" ", separators[n % 6], 3 + n % 17))
        for n in range(120)
    ] + edge_case_rows()
    # Add label noise so that no single rule fits the labels.
    docs = documents(spark, rows)
    labels = [(n, int((n % 6 < 2) != (n % 11 == 0))) for n in range(120)]
    model = train_quality_classifier(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    expected = Counter()
    for doc_id, text, actual_stats in docs.select(
        "doc_id", "text", text_statistics("text")
    ).collect():
        expected_stats = reference_statistics(text or "")
        assert actual_stats.asDict() == pytest.approx(expected_stats)
        weights = [
            weight
            for rule, weight in model.rules
            if all(condition.test(expected_stats) for condition in rule)
        ]
        score = 1 / (1 + math.exp(-model.intercept - sum(weights)))
        expected[doc_id, round(score, 9), int(score >= 0.3)] += 1
    actual = Counter(
        (row.doc_id, round(row.score, 9), row.predicted)
        for row in score_quality(docs, model).collect()
    )
    assert len(model.rules) > 1 and actual == expected


def test_lasso_logs_warning_when_not_converged(monkeypatch, caplog):
    features = np.array([[0], [0], [1], [1], [1]], bool)
    labels = np.array([0, 1, 1, 1, 0])
    fit_lasso_logistic(features, labels, np.array([0.01]))
    assert "not settled" not in caplog.text
    monkeypatch.setattr(rule_fitting, "_LASSO_STEPS", 1)
    fit_lasso_logistic(features, labels, np.array([0.01]))
    assert "not settled" in caplog.text
