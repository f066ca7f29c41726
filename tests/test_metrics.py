"""Tests for ranking metrics, risk tiers and alert sessionization against hand-computed results."""

import pytest

from riskloom.operators import alerts, metrics
from tests.comparison import assert_same_rows
from tests.made_up import HOUR, START, TICK, make_df

SCHEMA = "seq bigint, model_score double, is_fraud int"
SCORES = (0.9, 0.9, 0.85, 0.6, 0.4, 0.4, 0.2, 0.1, 0.99)
LABELS = (1, 0, 1, 1, 0, 1, 0, 0, None)


@pytest.fixture
def scored(spark):
    return make_df(spark, zip(range(1, 10), SCORES, LABELS), SCHEMA)


def test_roc_auc_and_pr_auc(scored, whole_or_sliced):
    assert metrics.roc_auc(scored).first()[0] == pytest.approx(0.75)
    assert metrics.pr_auc(scored).first()[0] == pytest.approx(0.6875)


def test_alert_threshold_is_inclusive(scored):
    assert_same_rows(metrics.confusion_matrix(scored), [(4, 3, 1, 2, 2, 2 / 3, 1 / 2)])
    assert metrics.precision_at_threshold(scored, 0.6).first()[0] == 0.75
    assert metrics.recall_at_threshold(scored, 0.4).first()[0] == 1.0


def test_precision_at_k(scored, whole_or_sliced):
    assert_same_rows(metrics.precision_at_k(scored, k=4), [(4, 3, 0.75, 0.75, 0.6)])
    assert_same_rows(metrics.precision_at_k(scored), [(1, 1, 1.0, 0.25, 0.9)])
    assert metrics.top_k_threshold(scored, k=50).first()[0] == 0.1


@pytest.mark.parametrize("label", [0, 1])
def test_auc_metrics_are_null_for_single_class(spark, label):
    single_class_df = make_df(spark, [(1, 0.9, label), (2, 0.1, label)], SCHEMA)
    assert_same_rows(
        metrics.compute_auc_metrics(single_class_df), [(2, 2 * label, None, None)]
    )


def test_threshold_sweep_is_inclusive_at_every_percentage(spark):
    scored_df = make_df(spark, [(pct, pct / 100, 1) for pct in range(101)], SCHEMA)
    assert_same_rows(
        metrics.threshold_sweep(scored_df).select("threshold_pct", "tp"),
        [(pct, 101 - pct) for pct in range(101)],
    )


def test_risk_tiers_are_configurable(spark):
    scores_df = make_df(spark, [(0.1,), (0.2,), (0.7,), (None,)], "model_score double")
    tiers_df = alerts.assign_risk_tiers(
        scores_df, {"block": 0.7, "watch": 0.2}, lowest="pass"
    )
    assert [row.tier for row in tiers_df.collect()] == [
        "pass",
        "watch",
        "block",
        "unscored",
    ]


def test_alerts_exactly_one_session_gap_apart_share_a_case(spark):
    times = (START, START, START + HOUR, START + 2 * HOUR + TICK)
    alerts_df = make_df(
        spark,
        [(1, time, 0.9, 2.0) for time in times],
        "user_id bigint, event_time timestamp_ntz, model_score double, amount double",
    )
    assert_same_rows(
        alerts.sessionize_alerts(alerts_df),
        [(1, times[0], times[2], 3, 0.9, 6.0), (1, times[3], times[3], 1, 0.9, 2.0)],
    )


def test_ties_at_top_percent_cutoff_are_broken_by_arrival_order(spark, whole_or_sliced):
    top_rows_by_segment = {
        None: [(0.9, 1), (0.5, 0), (0.5, 1), (0.5, 1), (0.5, 1)],
        "all fraud": [(0.5, 1)] * 5,
        "clean cut": [(0.9, 0), (0.7, 1), (0.7, 0), (0.5, 1), (0.5, 1)],
    }
    rows = [
        (seq, *row, segment)
        for segment, top_rows in top_rows_by_segment.items()
        for seq, row in enumerate(top_rows + [(0.1, 0)] * 295)
    ]
    scored_df = make_df(spark, rows, f"{SCHEMA}, segment string")
    metric_columns = ("precision_at_1pct", "top_k_threshold")
    expected = [(None, 2 / 3, 0.5), ("all fraud", 1.0, 0.5), ("clean cut", 1 / 3, 0.7)]
    assert_same_rows(
        metrics.compute_ranking_metrics(scored_df, ["segment"]).select(
            "segment", *metric_columns
        ),
        expected,
    )
    assert_same_rows(
        metrics.compute_ranking_metrics(scored_df.filter("segment IS NULL")).select(
            *metric_columns
        ),
        [(2 / 3, 0.5)],
    )
