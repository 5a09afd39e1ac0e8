import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from shelfstream.llm import routes
from shelfstream.llm.dice import KeyedRandom
from shelfstream.llm.packed import unpack
from shelfstream.llm.perplexity import score_perplexity
from shelfstream.llm.pitman_yor import SamplingSettings, train_language_model
from shelfstream.llm.seating import Restaurants
from shelfstream.llm.stirling import log_stirling, log_stirling_table
from tests.llm.corpus import documents, max_text_by_id, edge_case_rows, words_of
from tests.results import collect_rows

FAST_SAMPLING = SamplingSettings(contexts=Restaurants(0.7, 1.0), burn_in=0, samples=2)
WORDS = [f"w{n}" for n in range(12)]


def reference_table_distribution(
    customers: str, level: Restaurants, base: dict[str, float]
) -> Counter:
    """Compute the exact distribution of table counts per dish by enumerating all seating arrangements."""
    seatings = Counter({(): 1.0})
    for dish in customers:
        next_seatings = Counter()
        for tables, weight in seatings.items():
            next_seatings[(*tables, (dish, 1))] += (
                weight * (level.strength + level.discount * len(tables)) * base[dish]
            )
            for index, (table_dish, size) in enumerate(tables):
                if table_dish == dish:
                    updated_tables = (
                        *tables[:index],
                        (dish, size + 1),
                        *tables[index + 1 :],
                    )
                    next_seatings[updated_tables] += weight * (size - level.discount)
        seatings = next_seatings
    distribution = Counter()
    for tables, weight in seatings.items():
        distribution[
            tuple(sum(table_dish == dish for table_dish, _ in tables) for dish in base)
        ] += (weight / seatings.total())
    return distribution


def test_gibbs_sampling_converges_to_chinese_restaurant_posterior():
    level = Restaurants(0.6, 0.8)
    base = {"a": 0.5, "b": 0.2}
    customers = np.tile([4, 3], 40_000)
    tables = np.ones((40_000, 2), np.int64)
    for sweep in range(12):
        new_table_weights = level.draw_openness(
            tables.sum(axis=1), KeyedRandom(np.arange(40_000), sweep)
        )[:, None] * list(base.values())
        tables = level.draw_tables(
            customers,
            new_table_weights.ravel(),
            KeyedRandom(np.arange(80_000), sweep, 1),
        ).reshape(-1, 2)
    observed = Counter(map(tuple, tables.tolist()))
    for counts, probability in reference_table_distribution(
        "abababa", level, base
    ).items():
        assert observed[counts] / len(tables) == pytest.approx(probability, abs=0.008)


@pytest.mark.parametrize(
    ("discount", "pull"), list(product([0.5, 0.9], [0.2, 5.0, 80.0, 3_000.0]))
)
def test_table_counts_match_exact_distribution_for_many_customers(discount, pull):
    log_weights = log_stirling_table(discount, 1_000)[1_000] + np.arange(
        1_001
    ) * math.log(pull)
    exact_pmf = (
        np.exp(log_weights - log_weights.max())
        / np.exp(log_weights - log_weights.max()).sum()
    )
    samples = Restaurants(discount, 1.0).draw_tables(
        np.full(8_000, 1_000), np.full(8_000, pull), KeyedRandom(np.arange(8_000))
    )
    # Kolmogorov-Smirnov critical value at a significance level of 0.001.
    assert np.abs(
        np.cumsum(np.bincount(samples, minlength=1_001) / 8_000 - exact_pmf)
    ).max() < 1.95 / math.sqrt(8_000)


@pytest.mark.parametrize("discount", [0.02, 0.6, 0.9, 0.995])
def test_stirling_integral_matches_recurrence(discount):
    actual = log_stirling(
        discount, np.full(1_000, 1_000), np.arange(1, 1_001)
    ) + math.lgamma(1_000)
    assert actual == pytest.approx(
        log_stirling_table(discount, 1_000)[1_000, 1:], abs=1e-8
    )


def test_table_counts_match_poisson_limit_for_a_billion_customers():
    # Excluding one dominant table, the table count converges to a Poisson distribution with mean pull / discount.
    samples = Restaurants(0.9, 1.0).draw_tables(
        np.full(2_000, 10**9), np.full(2_000, 18.0), KeyedRandom(np.arange(2_000))
    )
    assert samples.mean() == pytest.approx(
        21, abs=0.4
    ) and samples.var() == pytest.approx(20, rel=0.12)


def generate_markov_text(seed: int) -> str:
    """Generate text from a noisy first-order Markov chain, followed by one very frequent bigram."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(rng.randrange(40)):
        word_ids.append(
            (word_ids[-1] * 5 + 1) % 12 if rng.random() < 0.8 else rng.randrange(12)
        )
    return " ".join(WORDS[word_id] for word_id in word_ids) + " W3" * 30


def test_probabilities_sum_to_one_and_beat_unigram_baseline(spark):
    model = train_language_model(
        documents(
            spark, [(n, generate_markov_text(n)) for n in range(200)] + [(None, None)]
        ),
        FAST_SAMPLING,
    )
    vocabulary = [*WORDS, "unknown"]
    # Per-token probabilities can be recovered from the scores of zero-, one- and two-word texts.
    probes = [
        "",
        *vocabulary,
        *(f"{first} {second}" for first, second in product(vocabulary, repeat=2)),
    ]
    texts = probes + [generate_markov_text(n) for n in range(200, 230)]
    rows = sorted(
        collect_rows(score_perplexity(documents(spark, list(enumerate(texts))), model)),
        key=lambda r: r["doc_id"],
    )
    probs = 10 ** np.array([row["score"] for row in rows[: len(probes)]])
    word_probs = probs[1:14]
    pair_probs = probs[14:].reshape(13, 13)
    # With e[w] = P(end of text | w), P(b | a) = pair_probs[a, b] / word_probs[a] * e[a] / e[b].
    inverse_end_probs = np.linalg.solve(
        np.eye(13) - pair_probs / word_probs[:, None], np.ones(13)
    )
    assert (inverse_end_probs > 1).all() and probs[
        0
    ] + word_probs @ inverse_end_probs == pytest.approx(1, rel=1e-4)
    held_out = rows[len(probes) :]
    assert sum(row["score"] for row in held_out) > 0.6 * sum(
        row["base_score"] for row in held_out
    )


def test_edge_case_counts_and_base_scores_are_correct_and_deterministic(spark):
    train_rows = [(n, generate_markov_text(n)) for n in range(30)] + edge_case_rows()
    eval_rows = [
        *edge_case_rows(),
        (1, generate_markov_text(1)),
        (2, generate_markov_text(1)),
        (3, "never seen w1"),
    ]
    models = [
        train_language_model(
            documents(spark, train_rows), SamplingSettings(burn_in=0, samples=1)
        )
        for _ in range(2)
    ]
    first, second = (
        {
            r["doc_id"]: r
            for r in collect_rows(score_perplexity(documents(spark, eval_rows), m))
        }
        for m in models
    )
    assert (
        first == second
        and first.keys() == max_text_by_id(eval_rows).keys()
        and first[1]["score"] == first[2]["score"]
    )
    counts = Counter(
        token for _, text in train_rows for token in [*words_of(text, lower=True), None]
    )
    for doc_id, text in max_text_by_id(eval_rows).items():
        row, tokens = first[doc_id], [*words_of(text, lower=True), None]
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row["train_tokens"] == counts.total() and row[
            "base_score"
        ] == pytest.approx(base_score, rel=1e-9)
        assert row["score"] < 0 and row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / len(tokens))
        )


@pytest.mark.parametrize("training", [[], [(1, "a b c")]])
def test_score_matches_closed_form_when_seating_is_deterministic(spark, training):
    sampling = SamplingSettings(
        Restaurants(0.7, 1.0), Restaurants(0.5, 2.0), burn_in=0, samples=1
    )
    model = train_language_model(documents(spark, training), sampling)
    bigrams = set(pairwise([None, *"abc", None])) if training else set()

    def probability(context: str | None, word: str | None) -> float:
        vocabulary = {word for _, word in bigrams}
        backoff_prob = (
            (word in vocabulary) * 0.5 + (2 + 0.5 * len(bigrams)) / (len(bigrams) + 1)
        ) / (2 + len(bigrams))
        return (
            (((context, word) in bigrams) * 0.3 + 1.7 * backoff_prob) / 2
            if context in vocabulary
            else backoff_prob
        )

    expected = sum(
        math.log10(probability(*pair)) for pair in pairwise([None, *"abza", None])
    )
    [scored] = score_perplexity(documents(spark, [(5, "a b z a")]), model).collect()
    assert scored.score == pytest.approx(expected, abs=1e-6)
    assert score_perplexity(documents(spark, []), model).collect() == []


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [None] * (order - 1) + [*words_of(text, lower=True), None]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def get_sampled_table_counts(model, texts: list[str]) -> dict[tuple, np.ndarray]:
    """Return the per-sample table counts for every n-gram of two or more tokens in the texts."""
    sampling = model.franchise.sampling
    grid = model.franchise.grid
    dishes = unpack(model.cells.toArrow()["dishes"].drop_null(), sampling.dish_type)
    stored_counts = {(dish["context"], dish["word"]): dish["tables"] for dish in dishes}
    codes, _, _ = grid.grams(pa.record_batch({"text": texts}))
    ngrams = [ngram for text in texts for ngram in extract_ngrams(text, sampling.order)]
    return {
        ngram[-length:]: stored_counts.get(key, np.ones(sampling.samples))
        for length, contexts in enumerate(grid.contexts(codes), 2)
        for ngram, key in zip(ngrams, zip(contexts, codes["word"]))
    }


def sums_chain(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain in which the previous word alone is uninformative."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(5), rng.randrange(5)]
    for _ in range(40):
        word_ids.append(
            sum(word_ids[-2:]) % 5 if rng.random() < 0.9 else rng.randrange(12)
        )
    return " ".join(WORDS[word_id] for word_id in word_ids)


def test_trigram_scores_match_brute_force_on_sampled_table_counts(spark):
    sampling = SamplingSettings(Restaurants(0.7, 1.0), burn_in=0, samples=2, order=3)
    train_texts = [*map(sums_chain, range(60)), "", "rare"]
    eval_texts = [*map(sums_chain, range(60, 70)), "", "w1 new w2 w3"]
    model = train_language_model(
        documents(spark, list(enumerate(train_texts))), sampling
    )
    tables, words = get_sampled_table_counts(model, train_texts), unpack(
        model.words.toArrow()["words"], sampling.word_type
    )
    vocabulary = [
        *sorted({word for text in train_texts for word in words_of(text)}),
        None,
    ]
    codes = model.franchise.grid.grams(
        pa.record_batch({"text": [" ".join(vocabulary[:-1])]})
    )[0]["word"]
    tables |= {
        (word,): words["root_tables"][words["word"] == code][0]
        for word, code in zip(vocabulary, codes)
    }
    customers = Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, 3)
    )
    for ngram in (ngram for ngram in tables if len(ngram) > 1):
        customers[ngram[1:]] = customers[ngram[1:]] + tables[ngram]
    assert all(
        ((1 <= tables[ngram]) & (tables[ngram] <= customers[ngram])).all()
        for ngram in tables
    )

    def compute_sample_probs(ngram: tuple) -> np.ndarray:
        if not ngram:
            return np.full(2, 1 / (len(vocabulary) + 1))
        level = sampling.contexts if ngram[:-1] else sampling.root
        context_ngrams = [g for g in tables if g[:-1] == ngram[:-1]]
        backoff_weight = level.strength + level.discount * sum(
            tables[g] for g in context_ngrams
        )
        weight = (
            customers[ngram]
            - level.discount * tables.get(ngram, 0)
            + backoff_weight * compute_sample_probs(ngram[1:])
        )
        return weight / (level.strength + sum(customers[g] for g in context_ngrams))

    def reference_scores(order: int) -> list[float]:
        return [
            sum(
                math.log10(compute_sample_probs(ngram).mean())
                for ngram in extract_ngrams(text, order)
            )
            for text in eval_texts
        ]

    actual = [
        row.score
        for row in sorted(
            score_perplexity(
                documents(spark, list(enumerate(eval_texts))), model
            ).collect()
        )
    ]
    assert actual == pytest.approx(reference_scores(3), abs=1e-5)
    assert sum(actual) > 0.8 * sum(reference_scores(2))


def test_scores_are_independent_of_partitioning_and_fan_out(spark, monkeypatch):
    rows = [
        (n, f"{generate_markov_text(n)} {sums_chain(n)} rare{n % 20}")
        for n in range(40)
    ]

    def train_and_score(
        shuffle_partitions: int, input_partitions: int
    ) -> dict[int, float]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        docs = documents(session, rows).repartition(input_partitions, "doc_id")
        model = train_language_model(
            docs, SamplingSettings(burn_in=0, samples=1, order=3)
        )
        assert model.franchise.grid.cells == shuffle_partitions
        return dict(score_perplexity(docs, model).select("doc_id", "score").collect())

    baseline = train_and_score(4, 1)
    monkeypatch.setattr(routes, "FAN_OUT", 3)
    assert train_and_score(9, 3) == baseline


@pytest.mark.parametrize(
    ("shards", "fan_out"), [(64, 4_096), (122_500, 4_096), (1_000, 7)]
)
def test_rows_per_batch_are_bounded_for_any_shard_count(monkeypatch, shards, fan_out):
    monkeypatch.setattr(routes, "FAN_OUT", fan_out)
    records = np.arange(200_000)
    routed = routes.Route.to(shards, records.dtype).send(records, records % shards)
    assert (
        len(routed) <= min(fan_out, 351) and max(routed["shard"].to_pylist()) < shards
    )
