import math
import re
from collections import Counter

import numpy as np
import pytest

from shelfstream.llm import decontamination, wand
from shelfstream.llm.arrays import sizes_to_offsets
from shelfstream.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    build_leak_report,
    split_question_and_answer,
)
from shelfstream.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    count_row_tuples,
)
from tests.results import collect_rows

ITEM_SCHEMA = "item_id LONG, question STRING, answer STRING"


@pytest.mark.parametrize("threshold", [0.3, 2.0, 4.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(4)
    term_probs = 1 / np.arange(1, 301) ** 0.7
    weights = rng.random((90, 300)) * (rng.random((90, 300)) < term_probs)
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(terms, entries, weights[entries, terms])
    query_mask = (rng.random((60, 300)) < term_probs) & weights.any(axis=0)
    query_mask[7] = False
    queries = [index.vocabulary.get_indexer(np.flatnonzero(row)) for row in query_mask]
    hits = index.search(
        np.concatenate(queries), sizes_to_offsets(query_mask.sum(axis=1)), threshold
    )
    scores = query_mask @ weights.T
    expected = {
        (query, entry): scores[query, entry]
        for query, entry in np.argwhere(scores >= threshold).tolist()
    }
    assert expected and {
        (query, entry): score for query, entry, score in hits
    } == pytest.approx(expected)


def test_unrelated_entries_do_not_increase_scoring_cost(monkeypatch):
    input_sizes, sums_by_cell = [], wand._sums_by_cell
    monkeypatch.setattr(
        wand,
        "_sums_by_cell",
        lambda *args: input_sizes.append(len(args[0])) or sums_by_cell(*args),
    )
    for count in (250, 25_000):
        terms = np.column_stack([np.arange(count) % 96, 100 + np.arange(count)]).ravel()
        index = BlockMaxIndex(
            terms, np.arange(count).repeat(2), np.tile([0.2, 0.8], count)
        )
        hits = index.search(
            index.vocabulary.get_indexer(terms[:400]), np.arange(0, 401, 2), 0.6
        )
        assert list(hits) == [(n, n, 1.0) for n in range(200)]
    assert input_sizes == [200, 200]


def test_scores_are_bm25_normalized_by_item_self_score(spark):
    items = ["a a b c", "a d", "b e f g h e"]
    items_df = spark.createDataFrame(
        [(n, item, None) for n, item in enumerate(items)], ITEM_SCHEMA
    )

    def bm25(query: str, item: str) -> float:
        score, terms = 0.0, item.split()
        for term in set(query.split()) & set(terms):
            doc_freq = sum(term in other.split() for other in items)
            term_freq = terms.count(term)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            score += (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(terms) / 4))
            )
        return score

    leaks_df = find_leaks(
        documents(spark, [(1, "e a z b a")]), items_df, LeakSettings(min_score=0.01)
    )
    expected = {
        n: bm25("e a z b a", item) / bm25(item, item) for n, item in enumerate(items)
    }
    assert dict(leaks_df.select("item_id", "score").collect()) == pytest.approx(
        expected
    )


def test_splits_text_into_question_and_answer(spark):
    texts = ["Who? Why? Because. So.", "One. Two. Three.\n", "Alone.", None]
    items_df = split_question_and_answer(
        spark.createDataFrame(enumerate(texts), "item_id LONG, text STRING")
    )
    assert [row[1:] for row in items_df.collect()] == [
        ("Who? Why?", " Because. So."),
        ("One. Two. ", "Three.\n"),
        ("Alone.", ""),
        ("", ""),
    ]


@pytest.mark.parametrize("max_postings", [300, 1_000_000])
def test_detects_leaks_at_any_offset_and_keeps_clean_documents(spark, max_postings):
    question = generate_text(1, 30)
    answer = generate_text(2, 6)
    long_question = generate_text(3, 300)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, ""),
        (3, None, None),
        (None, "red fox", ""),
    ]
    items += [
        (n, generate_text(n, 20), generate_text(-n - 500, 3)) for n in range(10, 16)
    ]
    contaminated = [
        (
            n,
            f"{generate_text(100 + n, n * 13)} {question}\n{answer} {generate_text(200 + n, 70)}",
        )
        for n in range(12)
    ]
    contaminated += [
        (20, f"{question} {answer}".upper().replace(" ", " ,\t")),
        (
            21,
            " ".join(
                [
                    "other" if i == 15 else word
                    for i, word in enumerate(question.split())
                ]
                + [answer]
            ),
        ),
        (22, f"{generate_text(50, 90)} {question}"),
        (23, f"{generate_text(51, 20_000)} {long_question}"),
        (24, "A red fox."),
        (None, f"{question} {answer}"),
        (9_051, f"{question} {answer}"),
    ]
    clean = [
        (30, " ".join(sorted(f"{question} {answer}".split()))),
        (31, answer),
        (32, long_question[:400]),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, contaminated + clean)
    leaks_df = find_leaks(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA), max_postings=max_postings
    )
    by_doc = {row["doc_id"]: row for row in collect_rows(leaks_df)}
    assert (by_doc[5]["question_overlap"], by_doc[5]["answer_overlap"]) == (1, 1)
    assert (by_doc[22]["question_overlap"], by_doc[22]["answer_overlap"]) == (1, 0)
    assert by_doc[30]["score"] == pytest.approx(1) and not by_doc[30]["leaked"]
    report_df = build_leak_report(docs_df, leaks_df)
    expected = [(doc_id, True) for doc_id, _ in contaminated] + [
        (doc_id, False) for doc_id, _ in clean
    ]
    assert count_row_tuples(report_df, "doc_id", "contaminated") == Counter(expected)
    assert report_df.filter("doc_id = 23").first().item_ids == [2]
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns and count_row_tuples(
        clean_df, "doc_id", "text"
    ) == Counter(clean)


def test_handles_empty_items_or_documents(spark):
    docs_df = documents(spark, [(1, "some text")])
    items_df = spark.createDataFrame([(1, "some", "text")], ITEM_SCHEMA)
    assert (
        drop_contaminated(docs_df, find_leaks(docs_df, items_df.limit(0))).count() == 1
    )
    assert (
        build_leak_report(
            docs_df.limit(0), find_leaks(docs_df.limit(0), items_df)
        ).collect()
        == []
    )


def reference_leaks(
    docs: list[tuple], items: list[tuple], settings: LeakSettings
) -> dict[tuple, tuple]:
    """Return (score, overlap, leaked) for each retrieved pair by scoring every passage against every item chunk."""

    def tokenize(text: str) -> list[str]:
        return re.findall(r"\w+", text)

    def split_into_chunks(words: list[str]) -> set[tuple]:
        size = math.ceil(len(words) / math.ceil(len(words) / settings.stride))
        return {
            tuple(words[start : start + size]) for start in range(0, len(words), size)
        }

    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + settings.ngram])
            for start in range(len(words) - settings.ngram + 1)
        ]

    terms_by_item = {
        item_id: (tokenize(question), tokenize(f"{question} {answer}"))
        for item_id, question, answer in items
    }
    chunks = [
        (item_id, chunk)
        for item_id, (question, item_terms) in terms_by_item.items()
        for chunk in split_into_chunks(item_terms)
        | (
            split_into_chunks(question)
            if len(question) >= settings.min_question_terms
            else set()
        )
    ]
    doc_freqs = Counter(t for _, chunk in chunks for t in set(chunk))
    avg_length = np.mean([len(chunk) for _, chunk in chunks])
    results = {}
    for item_id, chunk in chunks:
        (question, item_terms), length_norm = terms_by_item[item_id], 1.2 * (
            0.25 + 0.75 * len(chunk) / avg_length
        )
        idf = {
            term: math.log((len(chunks) + 1) / (doc_freqs[term] + 0.5))
            for term in chunk
        }
        weights = {
            term: idf[term] * count / (count + length_norm)
            for term, count in Counter(chunk).items()
        }
        for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
            passages = [
                set(words[start : start + 2 * settings.stride])
                for start in range(0, len(words), settings.stride)
            ]
            score = max(
                sum(weights.get(term, 0) for term in passage) for passage in passages
            ) / sum(weights.values())
            if score >= settings.min_score:
                starts = [
                    start
                    for start, ngram in enumerate(get_ngrams(item_terms))
                    if ngram in get_ngrams(words)
                ]
                covered = [
                    any(0 <= i - start < settings.ngram for start in starts)
                    for i in range(len(item_terms))
                ]
                question_overlap = np.mean(covered[: len(question)]) * (
                    len(question) >= settings.min_question_terms
                )
                result = (
                    score,
                    np.mean(covered),
                    float(
                        max(question_overlap, np.mean(covered)) >= settings.min_overlap
                    ),
                )
                results[doc_id, item_id] = max(
                    result, results.get((doc_id, item_id), result)
                )
    return results


def test_multiple_indexes_scan_input_once_and_match_reference(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "HELD_TERMS", 500)
    settings = LeakSettings(stride=16)
    items = [
        (n, generate_text(n, 8 + 3 * n), generate_text(50 + n, 4)) for n in range(10)
    ]
    edited_items = [
        apply_random_edits(" ".join(items[n % 10][1:]), n, n // 10) for n in range(120)
    ]
    docs = [
        (
            n,
            f"{generate_text(100 + n, n % 37)} {item_text} {generate_text(300 + n, 20)}",
        )
        for n, item_text in enumerate(edited_items)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts_df = (
        documents(spark, docs)
        .select("doc_id", "text")
        .mapInArrow(count_rows_read, "doc_id LONG, text STRING")
    )
    leaks = find_leaks(
        texts_df, spark.createDataFrame(items, ITEM_SCHEMA), settings, max_postings=150
    ).collect()
    expected = reference_leaks(docs, items, settings)
    assert rows_read.value == len(docs) and {row.leaked for row in leaks} == {
        True,
        False,
    }
    assert sorted((row.doc_id, row.item_id) for row in leaks) == sorted(expected)
    for row in leaks:
        assert (row.score, row.overlap, float(row.leaked)) == pytest.approx(
            expected[row.doc_id, row.item_id]
        )


def test_recall_on_lightly_edited_items(spark, record_property):
    items = [(n, generate_text(n, 34), generate_text(500 + n, 6)) for n in range(100)]
    edited_items = {
        1_000 * num_edits + n: apply_random_edits(f"{q} {a}", n, num_edits)
        for num_edits in (1, 2, 4, 8)
        for n, q, a in items
    }
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, n % 90)} {item_text} {generate_text(n + 100, 50)}")
            for n, item_text in edited_items.items()
        ],
    )
    leaks = (
        find_leaks(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
        .filter("leaked")
        .collect()
    )
    hits_by_edit_count = Counter(row.doc_id // 1_000 for row in leaks)
    record_property("recalled_of_100_by_edits", dict(hits_by_edit_count))
    assert all(row.item_id == row.doc_id % 1_000 for row in leaks)
    assert (
        hits_by_edit_count[1] == hits_by_edit_count[2] == 100
        and hits_by_edit_count[4] >= 90
    )
