"""Tests for toxicity scoring. All insults and threats are synthetic test data and target no one."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstream.llm.abuse_grammar import ALPHABET, ROLES, Symbol, grammar, stages
from shelfstream.llm.insult_lexicon import SEED_WEIGHTS, STEM_LENGTHS
from shelfstream.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from shelfstream.llm.transducers import Arc, Transducer
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id LONG, toxic INT"
STAGES = stages()

CLAUSES = {
    "You are an idiot.": (1, ["aimed insult"]),
    "YOU'RE such a total moron": (1, ["aimed insult"]),
    "I will hurt you": (1, ["aimed threat", "threat"]),
    "I hope you die": (1, ["aimed threat"]),
    "idiot and then scum": (1, ["insult"]),
    "I said you are an idiot": (1, ["aimed insult"]),
    "She said hello but you are an idiot": (1, ["aimed insult"]),
    "I do not care, you idiot": (1, ["aimed insult"]),
    "You are not an idiot.": (0, []),
    "You aren't a loser": (0, []),
    "I will never hurt you": (0, []),
    "She said you are an idiot": (0, ["reported"]),
    '"You idiot," he shouted.': (0, ["reported"]),
    "We will kill the process": (0, ["threat"]),
    "Smoking can kill you": (0, []),
    "Can you take out the trash": (0, ["insult"]),
    "Thank you. Idiot is a novel.": (0, ["insult"]),
    "Kill yourself": (1, ["aimed threat", "threat"]),
    "You are an idiot who writes garbage": (1, ["aimed insult", "insult"]),
    "You idiot, you never called me": (1, ["aimed insult"]),
    "You are a big idiot": (1, ["aimed insult"]),
    "I don't think you are an idiot": (0, []),
    "I will hang your coat": (0, ["threat"]),
    "Die Katze schläft": (0, []),
}

# Held-out examples: the grammar was not tuned on these.
ADDITIONAL_CLAUSES = {
    1: "Please go hang yourself | Just shoot them | You little moron | Listen, you miserable loser"
    " | I think you are scum"
    " | We are going to strangle him | You are a cretin and she told me why | He is a worthless bastard"
    " | I called you because you are an imbecile | I will burn your house down | Only a moron like you would ask",
    0: "Don't hurt yourself | Beat the eggs | I am not saying that you are stupid | Maria wrote that they are losers"
    " | He called me an idiot | You collect garbage on Mondays | We will shoot your wedding photos"
    " | I do not believe she is a fool | Did you hurt yourself | They would never stab you"
    " | 'Kill them,' the villain yelled",
}


@given(st.lists(st.sampled_from(ALPHABET), max_size=12))
@settings(deadline=None, max_examples=500)
def test_composed_transducer_matches_sequential_stages(symbols):
    total_weight, output_symbols = 0.0, symbols
    for stage in STAGES:
        weight, output_symbols = stage.best_path(output_symbols)
        total_weight += weight
    assert grammar().best_path(symbols) == (total_weight, output_symbols)
    assert total_weight == sum(symbol.worth for symbol in output_symbols)


def test_best_path_returns_max_weight_accepting_path():
    def get_arcs(state, symbol):
        return (
            [Arc("dead end", "x", 9), Arc("on", "y", 1), Arc("on", "z", 2)]
            if state == "on"
            else []
        )

    transducer = Transducer.build("a", "on", get_arcs, lambda state: state == "on")
    assert transducer.best_path("aa") == (4, ["z", "z"])
    assert transducer.best_path("b") is None


def test_predictions_use_clause_context(spark):
    scores = score_toxicity(documents(spark, list(enumerate(CLAUSES)))).collect()
    assert {
        text: (row.predicted, row.patterns) for text, row in zip(CLAUSES, scores)
    } == CLAUSES


def reference_evidence(text: str, model: ToxicityModel) -> float:
    """Run every clause in full through each transducer stage in order and sum the best-path weights."""
    lexicon = {
        entry: Symbol("insult", insult_weight)
        for entry, insult_weight in model.insults.items()
    }
    lexicon |= {
        word: Symbol(role) for role, words in ROLES.items() for word in words.split()
    }

    def lookup_symbol(term: str) -> Symbol:
        entries = [
            term,
            *(
                f"{term[:length]}*"
                for length in reversed(STEM_LENGTHS)
                if len(term) > length
            ),
        ]
        return next(
            (lexicon[entry] for entry in entries if entry in lexicon), ALPHABET[0]
        )

    total_weight = 0.0
    for clause in re.split(r"[.!?;\n]", text.lower()):
        symbols = list(map(lookup_symbol, re.findall(r"[^\W_]+", clause)))
        for stage in STAGES:
            weight, symbols = stage.best_path(symbols)
            total_weight += weight
    return total_weight


def test_scores_match_brute_force_over_all_clauses(spark):
    rng = random.Random(7)
    model = ToxicityModel({**SEED_WEIGHTS, "zorb*": SEED_WEIGHTS["idiot"]})
    parts = [
        *CLAUSES,
        *" ".join(CLAUSES).split(),
        "Zorbish",
        "zorb",
        *"!?;\n",
        *(generate_text(n, n % 6) for n in range(60)),
    ]
    texts = [
        " ".join(part.rstrip(".") for part in rng.choices(parts, k=rng.randrange(25)))
        for _ in range(400)
    ]
    scores_df, (intercept, slope) = (
        score_toxicity(documents(spark, list(enumerate(texts))), model),
        model.calibration,
    )
    evidence = [reference_evidence(text, model) for text in texts]
    expected = [
        1 / (1 + math.exp(-intercept - slope * math.log1p(weight)))
        for weight in evidence
    ]
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(expected)
    assert min(expected) < 0.5 < max(expected)


def test_accuracy_on_held_out_clauses(spark):
    rows = [
        (label, text)
        for label, texts in ADDITIONAL_CLAUSES.items()
        for text in texts.split(" | ")
    ]
    assert score_toxicity(documents(spark, rows)).filter(
        "predicted = doc_id"
    ).count() >= 0.8 * len(rows)


def test_learns_insult_despite_thousands_of_higher_ranked_terms(spark):
    distractors = [f"{n:04}x" for n in range(2_500)]
    texts = [
        " ".join(random.Random(n).sample(distractors, len(distractors)))
        for n in range(12)
    ]
    texts += [f"{generate_text(n, 30)} zarg" for n in range(8)] + [
        generate_text(n, 30) for n in range(20, 400)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 20)) for n in range(len(texts))], LABEL_SCHEMA
    )
    assert (
        "zarg"
        in train_toxicity_model(
            documents(spark, list(enumerate(texts))), labels_df
        ).insults
    )


def example(seed: int) -> str:
    """Generate a sample text. Every fifth seed adds two or three synthetic insults, each using one of two stems."""
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(0 if seed % 5 else rng.randint(2, 3)):
        words.insert(
            rng.randrange(60),
            rng.choice(["grulp", "ñarfo"]) + "".join(rng.choices("aeiouxyz", k=3)),
        )
    return " ".join(words) + " Take out the trash." * (seed % 3 == 0)


def test_learns_insults_from_labels_despite_near_duplicates(spark):
    near_duplicates = [
        (1_000 + n, apply_random_edits(example(0), n, 1)) for n in range(40)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    labels += [(1, None), (None, 1), (9_000, 0)]
    docs_df = documents(
        spark,
        [(n, example(n)) for n in range(300)] + near_duplicates + edge_case_rows(),
    )
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"grulp*", "ñarfo*"}
    assert "trash" not in model.insults
    held_out_rows = [(n, example(n)) for n in range(300, 400)] + [
        (400, "You are an idiot"),
        (401, "You are not an idiot"),
    ]
    scores = score_toxicity(documents(spark, held_out_rows), model).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scores)


def test_handles_edge_cases_and_insult_at_end_of_long_text(spark):
    rows = [*edge_case_rows(), (1, generate_text(1, 30_000) + " You idiot")]
    scores = score_toxicity(documents(spark, rows)).collect()
    assert [(row.doc_id, row.predicted) for row in scores] == [
        (doc_id, doc_id == 1) for doc_id, _ in rows
    ]
    assert all(0 <= row.score <= 1 for row in scores)


def test_empty_input_returns_default_model_and_no_scores(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.insults == ToxicityModel().insults
    assert model.calibration == pytest.approx(ToxicityModel().calibration)
    assert score_toxicity(documents(spark, []), model).collect() == []
