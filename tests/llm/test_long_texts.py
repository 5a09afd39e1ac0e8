"""Test that every operator processes multi-megabyte texts without truncation. All text is synthetic, including insults."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfstream.llm import queries
from shelfstream.llm.collocations import find_collocations
from shelfstream.llm.decontamination import find_leaks, split_question_and_answer
from shelfstream.llm.infilling import fill_in_middle, with_parts
from shelfstream.llm.line_dedup import dedupe_lines
from shelfstream.llm.mixing import measure_documents
from shelfstream.llm.ngram_join import find_near_duplicate_groups
from shelfstream.llm.perplexity import score_perplexity
from shelfstream.llm.pitman_yor import SamplingSettings, train_language_model
from shelfstream.llm.quality import RuleEnsemble, score_quality
from shelfstream.llm.repetition import check_repetition
from shelfstream.llm.rule_fitting import Condition
from shelfstream.llm.tokenizing import tokenizer_path
from shelfstream.llm.toxicity import score_toxicity
from tests.llm.corpus import documents, generate_text, count_row_tuples, words_of

LINES, WORDS_PER_LINE = 1_100, 400
TOTAL_WORDS = LINES * WORDS_PER_LINE


@pytest.fixture(scope="module")
def text() -> str:
    text = "\n".join(generate_text(seed, WORDS_PER_LINE) for seed in range(LINES))
    assert len(text.encode()) > 3_000_000
    return text


def test_token_files_contain_all_token_ids(spark, text):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER)))
    ids = np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID], "<u4"
    )
    summary = queries.tokenize_and_summarize(documents(spark, [(1, text)]))
    assert count_row_tuples(summary, "n_tokens", "ids_crc32") == {
        (len(ids), zlib.crc32(ids)): 1
    }


def test_quality_score_and_size_include_last_word(spark, text):
    docs = documents(spark, [(1, text), (2, f"{text} more")])
    model = RuleEnsemble(
        -5.0, (((Condition("n_words", True, TOTAL_WORDS + 0.5),), 10.0),)
    )
    assert count_row_tuples(score_quality(docs, model), "doc_id", "predicted") == {
        (1, 0): 1,
        (2, 1): 1,
    }
    assert count_row_tuples(measure_documents(docs), "doc_id", "size") == {
        (1, TOTAL_WORDS): 1,
        (2, TOTAL_WORDS + 1): 1,
    }


def test_duplicate_last_line_is_counted_and_removed(spark, text):
    docs = documents(spark, [(1, f"{text}\n{generate_text(0, WORDS_PER_LINE)}")])
    assert count_row_tuples(check_repetition(docs), "n_words", "n_dup_lines") == {
        (TOTAL_WORDS + WORDS_PER_LINE, 1): 1
    }
    [deduped] = dedupe_lines(docs).collect()
    assert deduped.removed_lines == [LINES] and deduped.text == text


def test_texts_with_long_differing_suffix_are_not_near_duplicates(spark, text):
    texts = {
        1: text,
        2: f"{text} more",
        3: f"{text} {generate_text(LINES, TOTAL_WORDS // 8)}",
    }
    words_by_id = {
        doc_id: words_of(doc_text, lower=True) for doc_id, doc_text in texts.items()
    }
    shingle_counts = {
        doc_id: len(set(zip(words, words[1:], words[2:])))
        for doc_id, words in words_by_id.items()
    }
    groups = find_near_duplicate_groups(
        documents(spark, list(texts.items())), width=3, threshold=0.9, count_links=False
    )
    expected = {
        (1, shingle_counts[1], 1): 1,
        (2, shingle_counts[2], 1): 1,
        (3, shingle_counts[3], 3): 1,
    }
    assert count_row_tuples(groups, "doc_id", "n_shingles", "component_id") == expected


def test_detects_toxicity_and_benchmark_leak_at_end_of_text(spark, text):
    item = generate_text(LINES, 40)
    docs = documents(spark, [(1, f"{text} You are an idiot."), (2, f"{text} {item}")])
    items = split_question_and_answer(
        spark.createDataFrame([(7, item)], "item_id LONG, text STRING")
    )
    assert count_row_tuples(score_toxicity(docs), "doc_id", "predicted") == {
        (1, 1): 1,
        (2, 0): 1,
    }
    assert count_row_tuples(find_leaks(docs, items), "doc_id", "item_id").keys() == {
        (2, 7)
    }


def test_language_model_trains_on_and_scores_every_token(spark, text):
    model = train_language_model(
        documents(spark, [(1, f"{text} last")]), SamplingSettings(burn_in=0, samples=1)
    )
    scores = score_perplexity(documents(spark, [(2, f"{text} last unseen")]), model)
    assert count_row_tuples(scores, "n_tokens", "n_known", "train_tokens") == {
        (TOTAL_WORDS + 3, TOTAL_WORDS + 2, TOTAL_WORDS + 2): 1
    }


def test_counts_collocation_at_end_of_text(spark, text):
    collocations = find_collocations(
        documents(spark, [(1, text + " closing words." * 100)]),
        min_count=100,
        max_words=5,
    )
    assert (
        count_row_tuples(collocations, "phrase", "occurrences", "lang_words")[
            "closing words", 100, TOTAL_WORDS + 200
        ]
        == 1
    )


def test_infilling_example_round_trips(spark, text):
    [example] = with_parts(
        fill_in_middle(documents(spark, [(1, text)]), percent=100)
    ).collect()
    assert (
        example.form != "plain"
        and example.n_units == len(text)
        and example.restored == text
    )
