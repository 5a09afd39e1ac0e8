"""An interpretable quality classifier: a sparse ensemble of weighted rules over text statistics.

The rules are fitted on a bounded sample of labelled documents and compiled into one column expression, so scoring a
corpus takes one pass and no shuffle.
"""

import json
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.labelled import sample_labelled_docs
from shelfstream.llm.rule_fitting import (
    Condition,
    Rule,
    evaluate_rule,
    fit_lasso_logistic,
    prior_log_odds,
    propose_rules,
)
from shelfstream.llm.runtime import select_texts
from shelfstream.llm.text_statistics import STATISTICS, text_statistics

THRESHOLD = 0.3


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of high quality are the intercept plus the weights of the matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, statistics: Column) -> Column:
        """Build a column expression for the predicted probability from a struct of text statistics."""
        terms = [
            F.when(
                reduce(and_, (condition.test(statistics) for condition in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.rules
        ]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        payload = json.loads(text)
        rules = tuple(
            (tuple(Condition(*fields) for fields in rule), weight)
            for rule, weight in payload["rules"]
        )
        return cls(payload["intercept"], rules)

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    stats_pdf: pd.DataFrame,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.05,
    seed: int = 0,
) -> RuleEnsemble:
    """Generate candidate rules and fit their weights, ordering the result by descending absolute weight.

    Each rule's L1 penalty is `penalty` times the square root of the number of examples, plus 10% for each
    additional condition, so the simpler of two equally predictive rules is preferred.
    """
    rules = propose_rules(stats_pdf, labels, trees, depth, seed)
    if not rules:
        return RuleEnsemble(prior_log_odds(labels))
    features = np.column_stack([evaluate_rule(rule, stats_pdf) for rule in rules])
    penalties = (
        penalty
        * np.sqrt(len(labels))
        * np.array([0.9 + 0.1 * len(rule) for rule in rules])
    )
    intercept, weights = fit_lasso_logistic(features, labels, penalties)
    selected_rules = [
        (rule, float(weight)) for rule, weight in zip(rules, weights) if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(selected_rules, key=lambda item: -abs(item[1])))
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    **fit_kwargs,
) -> RuleEnsemble:
    """Train on at most `max_examples` labelled documents, collecting only their text statistics to the driver.

    Null labels are ignored. With no labels, every text scores 0.5. With a single class, all texts get the same
    score, close to that class. `fit_kwargs` is forwarded to `fit_rule_ensemble`.
    """
    examples = sample_labelled_docs(docs, labels, label_col, max_examples)
    stats_df = examples.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    stats_pdf = (
        stats_df.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    return fit_rule_ensemble(
        stats_pdf[list(STATISTICS)], stats_pdf["label"].to_numpy(), **fit_kwargs
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `predicted`, which is 1 when `score >= threshold`.

    The score depends only on the full text. Every row is scored, including rows with null or duplicate ids.
    Null text is treated as empty, with all statistics equal to 0. Empty input produces empty output.
    """
    stats_df = select_texts(docs).select(
        "doc_id", text_statistics("text").alias("statistics")
    )
    scored_df = stats_df.select(
        "doc_id", model.probability(F.col("statistics")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, preserving all input columns."""
    stats_df = docs.select(
        F.struct("*").alias("row"), text_statistics("text").alias("statistics")
    )
    return stats_df.where(model.probability(F.col("statistics")) >= threshold).select(
        "row.*"
    )
