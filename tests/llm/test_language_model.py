"""Tests for Stupid Backoff scores against hand-computed values, a brute-force reference and SQL."""

import math
import re
from collections import Counter

import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.language_model import score_with_backoff
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def tokens(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        "".join(char.lower()[0] for char in text or ""),
    )


def ngram_counts(texts, order):
    return Counter(
        tuple(words[end + 1 - n : end + 1])
        for words in map(tokens, texts)
        for end in range(len(words))
        for n in range(min(order, end + 1) + 1)
    )


def brute_force(text, counts, order):
    words = tokens(text)
    backoffs = 0
    log10_score = 0.0
    for end in range(len(words)):
        ngram = tuple(words[max(end + 1 - order, 0) : end + 1])
        while ngram and not counts[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        log10_score += math.log10(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
        )
    log10_score += backoffs * math.log10(0.4)
    return (
        len(words),
        backoffs,
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
    )


def test_backoff_score_matches_hand_computed_value(spark):
    result = score_with_backoff(
        documents(spark, ["A b, c d z"]), documents(spark, ["a b c", "a b a", "c d"])
    ).first()
    # Factors in order: unigram, bigram, trigram, bigram after one backoff, unseen word after three backoffs.
    expected = 3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 9)
    assert (result.n_words, result.n_backoffs, 10**result.log10_score) == (
        5,
        4,
        pytest.approx(expected),
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(3, 10_000, 100), (3, 10_000, 3), (5, 10**9, 2), (1, 50_000, 100)],
)
def test_leave_one_out_scores_match_brute_force_on_edge_cases(
    spark, order, block_bytes, fan_out
):
    rows = make_edge_case_rows()
    counts = ngram_counts([row[1] for row in rows], order)
    expected = [
        (row[0], *brute_force(row[1], counts - ngram_counts([row[1]], order), order))
        for row in rows
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "block", "n", "counts", "n_words"
    )
    assert_same_rows(
        score_with_backoff(docs, order=order, block_bytes=block_bytes, fan_out=fan_out),
        expected,
    )


@pytest.mark.parametrize("fan_out", [4, 100])
def test_scores_against_separate_training_corpus(spark, fan_out):
    corpus = [prose(seed) for seed in range(40)]
    texts = [prose(3), prose("new"), prose(1, lang="xb"), None]
    expected = [
        (doc_id, *brute_force(text, ngram_counts(corpus, 3), 3))
        for doc_id, text in enumerate(texts)
    ]
    scores = score_with_backoff(
        documents(spark, texts),
        documents(spark, corpus),
        block_bytes=2000,
        fan_out=fan_out,
    )
    assert_same_rows(scores, expected)
    assert expected[0][-1] < expected[1][-1] < expected[2][-1]


def test_handles_empty_input_and_texts_without_words(spark):
    assert score_with_backoff(documents(spark, [])).collect() == []
    assert_same_rows(
        score_with_backoff(documents(spark, [None, "..."])),
        [(0, 0, 0, 0.0, None), (1, 0, 0, 0.0, None)],
    )


def test_query_matches_sql_and_reuses_exchange(spark, small_data):
    scores = queries.language_model_scores(spark, small_data)
    assert_matches_sql(scores, queries_sql.LANGUAGE_MODEL_SCORES, small_data)
    assert "ReusedExchange" in scores._jdf.queryExecution().executedPlan().toString()
