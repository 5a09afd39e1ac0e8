"""Toxicity scoring based on clause matches against an abuse grammar.

A lexicon assigns each word a role, and the grammar scores each clause that contains an insult or a harm word. A text's
evidence is the sum of its clause scores. Labelled documents are used to learn additional insults and to calibrate
evidence to a toxicity probability.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.abuse_grammar import ALPHABET, CUE_ROLES, ROLES, Symbol, grammar
from shelfstream.llm.arrays import sorted_distinct
from shelfstream.llm.insult_lexicon import (
    SEED_WEIGHTS,
    get_lexicon_entries,
    learn_insults,
    deduplicate_examples,
)
from shelfstream.llm.labelled import sample_labelled_docs
from shelfstream.llm.rule_fitting import sigmoid
from shelfstream.llm.runtime import replace_invalid_utf8, select_texts
from shelfstream.llm.words import byte_class, measure_texts, split_terms

THRESHOLD = 0.5

_CLAUSE_ENDS = byte_class(".!?;\n")
# Two consecutive plain words terminate any pattern, so longer runs can be collapsed to two without changing the score.
_PLAIN_RUN = re.compile(b"\0{3,}")
_IS_CUE = np.array([symbol.role in CUE_ROLES for symbol in ALPHABET])

# Calibration prior as (evidence, toxic fraction) points, each weighted as two examples.
_PRIOR_POINTS = ((0.0, 0.01), (1.0, 0.3), (2.0, 0.8), (3.0, 0.97))


@lru_cache(maxsize=1 << 14)
def _score_clause(symbols: bytes) -> tuple[float, frozenset[str]]:
    """Return the weight and matched patterns of a clause encoded as `ALPHABET` indices."""
    weight, outputs = grammar().best_path(ALPHABET[index] for index in symbols)
    return weight, frozenset(symbol.role for symbol in outputs if symbol.worth)


def _fit_calibration(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on log(1 + evidence) with Newton's method and return (intercept, slope)."""
    prior_evidence, prior_labels = np.repeat(_PRIOR_POINTS, 2, axis=0).T
    inputs = np.log1p(np.append(evidence, prior_evidence))
    labels = np.append(labels, prior_labels)
    design = np.column_stack([np.ones(len(inputs)), inputs])
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        weights += np.clip(np.linalg.solve(hessian, design.T @ (labels - probs)), -2, 2)
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights and a linear calibration from log(1 + evidence) to log odds. The defaults need no training."""

    insults: Mapping[str, float] = field(default_factory=lambda: SEED_WEIGHTS)
    calibration: tuple[float, float] = _fit_calibration(np.empty(0), np.empty(0))

    def matches(self, text: Column | str) -> Column:
        """Return a struct of each text's `evidence`, number of contributing clauses and matched `patterns`."""
        return measure_texts(
            text, self._match, "evidence DOUBLE, n_clauses LONG, patterns ARRAY<STRING>"
        )

    def probability(self, evidence: Column) -> Column:
        intercept, slope = self.calibration
        return 1 / (1 + F.exp(-intercept - slope * F.log1p(evidence)))

    def _symbols(self, terms: pa.Array) -> np.ndarray:
        """Map each term to its `ALPHABET` index, preferring a whole-word match and then the longest stem."""
        lexicon = {
            entry: Symbol("insult", weight) for entry, weight in self.insults.items()
        }
        lexicon |= {
            word: Symbol(role)
            for role, words in ROLES.items()
            for word in words.split()
        }
        symbol_ids = np.array([*map(ALPHABET.index, lexicon.values()), 0], np.uint8)
        encoded = terms.dictionary_encode()
        lexicon_keys = pa.array(list(lexicon), terms.type)
        symbols = np.zeros(len(encoded.dictionary), np.uint8)
        for entries in get_lexicon_entries(encoded.dictionary):
            matched_ids = symbol_ids[
                pc.index_in(entries, lexicon_keys).fill_null(-1).to_numpy()
            ]
            symbols = np.where(matched_ids > 0, matched_ids, symbols)
        return symbols[encoded.indices.to_numpy()]

    def _match(self, texts: pa.Array) -> dict:
        terms = split_terms(texts)
        symbols = self._symbols(terms.strings())
        clause_ends = np.flatnonzero(_CLAUSE_ENDS[terms.data])
        offsets = np.append(0, np.searchsorted(terms.starts, clause_ends))
        clauses = sorted_distinct(
            np.searchsorted(clause_ends, terms.starts[_IS_CUE[symbols]])
        )
        text_ids = (
            np.searchsorted(terms.text_offsets, clause_ends[clauses], "right") - 1
        )
        evidence = np.zeros(len(texts))
        clause_counts = np.zeros(len(texts), np.int64)
        patterns = [frozenset()] * len(texts)
        for text_id, start, end in zip(
            text_ids.tolist(), offsets[clauses].tolist(), offsets[clauses + 1].tolist()
        ):
            weight, clause_patterns = _score_clause(
                _PLAIN_RUN.sub(b"\0\0", symbols[start:end].tobytes())
            )
            evidence[text_id] += weight
            clause_counts[text_id] += weight > 0
            patterns[text_id] |= clause_patterns
        pattern_lists = pa.array(map(sorted, patterns), pa.list_(pa.string()))
        return {
            "evidence": evidence,
            "n_clauses": clause_counts,
            "patterns": pattern_lists,
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Learn insult weights and fit the calibration on at most `max_examples` labelled documents.

    Null labels are ignored. Returns the default model if there are no labels.
    """
    examples = deduplicate_examples(
        replace_invalid_utf8(
            sample_labelled_docs(docs, labels, label_col, max_examples)
        )
    )
    insults = learn_insults(examples)
    evidence = ToxicityModel(insults).matches("text")["evidence"].alias("evidence")
    scored = examples.select("doc_id", evidence, "label").toArrow().sort_by("doc_id")
    return ToxicityModel(
        insults,
        _fit_calibration(scored["evidence"].to_numpy(), scored["label"].to_numpy()),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted`, with `evidence`, `n_clauses` and `patterns` as explanation.

    Runs in one pass without a shuffle. Each score depends only on the document's full text. Every row is scored, even
    if its ID is null or duplicated. Null or empty texts have zero evidence. Empty input produces empty output.
    """
    matched = replace_invalid_utf8(select_texts(docs)).select(
        "doc_id", model.matches("text").alias("matches")
    )
    score = model.probability(F.col("matches.evidence"))
    predicted = (score >= threshold).cast("int")
    return matched.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "matches.*"
    )
