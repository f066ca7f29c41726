"""Tests for quality metrics against a brute-force reference, and for classifier held-out accuracy and calibration."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from riskloom.llm import queries
from riskloom.llm.quality import QualityModel, score_quality, train_quality_model
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.made_up import make_df

LABEL_SCHEMA = "doc_id bigint, quality int"
ZERO_WEIGHT_MODEL = QualityModel(np.zeros(16, np.float32), 0.0)
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def junk(seed):
    """Generate deliberately corrupted text to use as a low-quality test document."""
    return " ".join(f"{word.upper()}!!" for word in prose(seed).split())


def test_metrics_match_brute_force_on_edge_cases_and_at_thresholds(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
        ["p", "q"],
        ["r", "p", "q", "r"],
    ]
    rows = make_edge_case_rows() + [
        (99, " ".join(words), None, None) for words in boundary_cases
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            documents(spark, rows).coalesce(1), "n_words", "kept", "quality"
        ),
        ZERO_WEIGHT_MODEL,
    )
    assert_same_rows(
        scored_df.select("doc_id", *METRIC_COLUMNS),
        [(row[0], *brute_force(row[1])) for row in rows],
    )


@pytest.mark.parametrize("texts", [[], [None], ["a b"]])
def test_handles_batches_with_few_or_no_words(spark, texts):
    assert_same_rows(
        score_quality(documents(spark, texts), ZERO_WEIGHT_MODEL).select(
            *METRIC_COLUMNS
        ),
        map(brute_force, texts),
    )


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [(junk if doc_id % 2 else prose)(doc_id) for doc_id in range(2400)]
    )
    labels = [
        (doc_id, int(rng.random() < (0.2 if doc_id % 2 else 0.85)))
        for doc_id in range(2000)
    ]
    labels += [(None, 1), (3, None), (5, 7), (4, 0), (4, 1), (10**6, 1), *labels[:50]]
    conflicting_df = with_conflicting_columns(
        docs.union(docs.limit(5)), "label", "features", "held_out", "quality"
    )
    model = train_quality_model(
        conflicting_df,
        with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA), "text"),
    )
    held_out_groups = score_quality(docs.filter("doc_id >= 2000"), model).groupBy(
        col("doc_id") % 2
    )
    means = held_out_groups.agg(avg("quality"), avg(col("kept").cast("double")))
    assert_same_rows(means, [(0, 0.85, 1.0), (1, 0.2, 0.0)], tolerance=0.07)


@pytest.mark.parametrize(
    ("labels", "max_rows"), [([], 100), ([0] * 20, 100), ([0, 1] * 10, 1)]
)
def test_falls_back_to_base_rules_when_a_class_is_missing(spark, labels, max_rows):
    docs = documents(spark, [prose(seed) for seed in range(20)])
    model = train_quality_model(
        docs, make_df(spark, enumerate(labels), LABEL_SCHEMA), max_rows
    )
    assert_same_rows(
        score_quality(docs, model).select("quality", "kept"), [(0.5, True)] * 20
    )


def test_held_out_accuracy_on_stored_documents(spark, medium_data):
    docs, labels = (
        spark.read.parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, train_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    ).filter("NOT base_failed")
    held_out_rows = (
        scored_df.select("doc_id", "kept")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert {row.quality for row in held_out_rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in held_out_rows]) >= 0.98


def test_query_keeps_only_high_quality_documents(spark, small_data):
    labels = spark.read.parquet(f"{small_data}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    scored_rows = (
        queries.quality_rules(spark, small_data).join(labels, "doc_id").collect()
    )
    assert scored_rows and all(
        row.kept == (row.good and not row.base_failed) for row in scored_rows
    )
