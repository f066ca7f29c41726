"""Tests for language identification: held-out accuracy, and n-gram filters compared with exact sets."""

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.language_id import identify_language, fit_language_filters
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (seed, prose(seed, lang=lang), lang, None)
    for lang in SYLLABLES
    for seed in range(20)
]


def ngrams(text):
    normalized = (
        " "
        + " ".join("".join(c.lower()[0] if c.isalpha() else " " for c in text).split())
        + " "
    )
    return [
        normalized[start : start + n]
        for n in (2, 3, 4)
        for start in range(len(normalized) - n + 1)
    ]


def exact_ngram_coverage(text, lang):
    training_ngrams = {
        ngram for row in TRAINING_ROWS if row[2] == lang for ngram in ngrams(row[1])
    }
    return float(np.mean([ngram in training_ngrams for ngram in ngrams(text)]))


@pytest.fixture(scope="module")
def filters(spark):
    invalid_rows = [
        (1, None, "null-text", None),
        (2, "12 + 3", "figures", None),
        (None, "qqq www", None, None),
    ]
    return fit_language_filters(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS + TRAINING_ROWS[:3] + invalid_rows),
            "ngram",
            "count",
        )
    )


def test_predicts_language_and_ngram_coverage_for_unseen_texts(spark, filters):
    texts = {
        prose("new", size, lang).upper() + " 1, qq": lang
        for lang in SYLLABLES
        for size in (2, 10, 500)
    }
    predictions = identify_language(documents(spark, texts), filters).select(
        "text", "lang_pred", "score"
    )
    assert sorted(filters.languages) == sorted(SYLLABLES)
    assert_same_rows(
        predictions,
        [
            (text, lang, exact_ngram_coverage(text, lang))
            for text, lang in texts.items()
        ],
        1e-3,
    )


def test_prediction_uses_full_text(spark, filters):
    text = prose(1, 20_000, "xa") + " " + prose(2, 30_000, "xc")
    assert (
        identify_language(documents(spark, [text]), filters).first().lang_pred == "xc"
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = identify_language(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "score", "lang_pred"
        ),
        filters,
    ).collect()
    assert_same_rows([row[:4] for row in predictions], make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_corrects_for_false_positives_in_saturated_filters(spark):
    saturated_filters = fit_language_filters(
        documents(spark, TRAINING_ROWS), slot_bits=11
    )
    unknown_language_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 20_000))
    )
    assert saturated_filters.false_positives.min() > 0.15
    assert (
        identify_language(documents(spark, [unknown_language_text]), saturated_filters)
        .first()
        .score
        < 0.03
    )


def test_handles_more_than_eight_languages_and_breaks_ties(spark):
    rows = [(i, chr(0x4E00 + i) * 5, f"l{i:02}", None) for i in range(20)]
    tied_rows = [(50, "zzz", "rare", None), (51, "zzz zzz", "usual", None)]
    predictions = identify_language(
        documents(spark, rows + tied_rows[:1]),
        fit_language_filters(documents(spark, rows + tied_rows)),
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"),
        [(row[0], row[2]) for row in rows] + [(50, "usual")],
    )


def test_handles_empty_input_and_empty_training_set(spark, filters):
    assert identify_language(documents(spark, []), filters).collect() == []
    predictions = identify_language(
        documents(spark, ["word", None]), fit_language_filters(documents(spark, []))
    )
    assert_same_rows(predictions.select("lang_pred", "score"), [("und", 0.0)] * 2)


def test_held_out_accuracy_on_stored_documents(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_rows = (
        queries.language_id(spark, medium_data)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert (
        len(held_out_rows) > 150
        and np.mean([row.lang_pred == row.lang for row in held_out_rows]) >= 0.97
    )
