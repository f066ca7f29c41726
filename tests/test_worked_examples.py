"""Test against hand-computed results on synthetic data with ties, missing values and single-class labels."""

import math

import pytest

from riskloom.models.anomaly import SIGNALS, AnomalyBaseline
from riskloom.models.explanations import permutation_importance
from riskloom.models.forest import Forest, Node
from riskloom.operators import breakdowns, metrics, monitoring, quality
from riskloom.operators.corrections import with_current_labels
from riskloom.operators.duplicates import find_duplicate_rows, deduplicate_transactions
from riskloom.operators.entities import summarize_device_history, compute_user_baselines
from riskloom.operators.features import DEVICE_ACTIVITY_FEATURES, add_features
from riskloom.operators.habits import (
    compute_speed_zscores,
    impute_user_medians,
    count_known_fraud,
)
from riskloom.operators.windows import add_history_features
from riskloom.schema import VERDICT_COLUMNS, to_ddl
from tests.comparison import assert_same_rows
from tests.made_up import DAY, HOUR, START, make_df, payment

SCORED_SCHEMA = "seq bigint, model_score double, is_fraud int, amount double"
ROWS = [
    (1, 0.9, 1, 30.0),
    (2, 0.7, 1, 4.0),
    (3, 0.7, 0, 9.0),
    (4, 0.5, None, 9.0),
    (5, 0.2, 0, 9.0),
    (6, 0.1, 1, None),
]


def test_pr_curve_has_one_point_per_distinct_labelled_score(spark):
    expected = [
        (0, None, 0, 0, 1.0, 0.0, 0.0),
        (1, 0.9, 1, 0, 1.0, 1 / 3, 0.0),
        (2, 0.7, 2, 1, 2 / 3, 2 / 3, 0.5),
        (3, 0.2, 2, 2, 0.5, 2 / 3, 1.0),
        (4, 0.1, 3, 2, 0.6, 1.0, 1.0),
    ]
    assert_same_rows(metrics.pr_curve(make_df(spark, ROWS, SCORED_SCHEMA)), expected)
    assert_same_rows(
        metrics.pr_curve(make_df(spark, ROWS[4:5], SCORED_SCHEMA)),
        [expected[0], (1, 0.2, 0, 1, 0.0, None, 1.0)],
    )


def test_selects_lowest_threshold_meeting_target_precision(spark):
    result_df = metrics.threshold_for_precision(
        make_df(spark, ROWS, SCORED_SCHEMA), (60, 61, 90)
    )
    assert_same_rows(
        result_df,
        [
            (60, 0.1, 5, 3, 0.6, 1.0),
            (61, 0.7, 3, 2, 2 / 3, 2 / 3),
            (90, 0.9, 1, 1, 1.0, 1 / 3),
        ],
    )
    assert_same_rows(
        metrics.threshold_for_precision(
            make_df(spark, ROWS[2:5], SCORED_SCHEMA), (50,)
        ),
        [(50, *[None] * 5)],
    )


def test_selects_threshold_maximizing_savings(spark):
    result_df = metrics.threshold_for_savings(
        make_df(spark, ROWS, SCORED_SCHEMA), (1, 2, 30)
    )
    assert_same_rows(
        result_df,
        [(1, 31.0, 0.7, 3, 2, 34.0), (2, 28.0, 0.9, 1, 1, 30.0), (30, *[None] * 5)],
    )


def test_deciles_break_ties_by_arrival_order(spark):
    result_df = metrics.gains_table(make_df(spark, ROWS, SCORED_SCHEMA)).select(
        "decile", "frauds", "captured"
    )
    assert_same_rows(
        result_df,
        [(1, 1, 1 / 3), (3, 1, 2 / 3), (5, 0, 2 / 3), (7, 0, 2 / 3), (9, 1, 1.0)],
    )


def test_weekly_drift_uses_first_month_as_baseline(spark):
    rows = [(START, 0.1)] * 5 + [(START + 35 * DAY, 0.85)] * 5
    result_df = monitoring.weekly_drift(
        make_df(spark, rows, "scored_at timestamp_ntz, model_score double")
    )
    # Two bins swap proportions (0.55 and 0.05), so the population stability index is ln(11).
    assert_same_rows(
        result_df,
        [
            (START.date(), 5, 0.0, 0.0),
            ((START + 35 * DAY).date(), 5, 1.0, math.log(11)),
        ],
    )


def test_daily_and_segment_metrics(spark):
    rows = [(*row, START, "web") for row in ROWS] + [
        (7, 0.95, 0, 1.0, START + DAY, None)
    ]
    scored_df = make_df(
        spark, rows, f"{SCORED_SCHEMA}, scored_at timestamp_ntz, channel string"
    )
    pr_auc = (1 + (1 + 2 / 3) / 2 + (0.5 + 0.6) / 2) / 3
    expected_daily = [
        (START.date(), 5, 3, 1, 3.5 / 6, pr_auc, 1.0, 0.9),
        ((START + DAY).date(), 1, 0, 1, None, None, 0.0, 0.95),
    ]
    assert_same_rows(monitoring.daily_metrics(scored_df), expected_daily)
    expected_segments = [
        ("channel", "web", 5, 3, 1, 1.0, 1 / 3, 3.5 / 6),
        ("channel", None, 1, 0, 1, 0.0, None, None),
    ]
    assert_same_rows(
        monitoring.segment_metrics(scored_df, ["channel"]), expected_segments
    )


def test_compare_scorers_uses_only_rows_scored_by_both(spark):
    rows = [(0.9, 0.1, 1), (0.9, 0.9, 1), (0.2, 0.9, 0), (0.9, None, 0)]
    result_df = monitoring.compare_scorers(
        make_df(
            spark, rows, "model_score double, challenger_score double, is_fraud int"
        )
    )
    assert_same_rows(
        result_df.drop("pr_auc"),
        [("champion", 3, 2, 2, 1, 1, 1.0), ("challenger", 3, 2, 1, 1, 0, 0.25)],
    )


def test_fraud_type_recall_excludes_unscored_rows(spark):
    rows = [
        ("theft", 1, 0.85, 5.0),
        ("theft", 1, 0.2, 7.0),
        ("theft", 1, None, 1.0),
        (None, 1, None, math.nan),
    ]
    scored_df = make_df(
        spark,
        rows,
        "fraud_type string, is_fraud int, model_score double, amount double",
    )
    expected = [("theft", 3, 2, 1, 0.5, 5.0, 8.0), (None, 1, 0, 0, None, 0.0, 0.0)]
    assert_same_rows(monitoring.fraud_type_recall(scored_df), expected)


def test_rule_performance_evaluates_rule_in_isolation(spark):
    scored_df = make_df(
        spark,
        [(2, 1), (1, 1), (1, 0), (1, None), (0, 0)],
        "geo_points int, is_fraud int",
    )
    expected = [
        (2, 1, 1, 1, 1.0, 1.0, 0.5),
        (1, 3, 2, 1, 0.5, 2 / 3, 1.0),
        (0, 1, 1, 0, 0.0, 0.5, 1.0),
    ]
    assert_same_rows(
        monitoring.rule_performance(scored_df, ["geo_points"]).drop("rule_name"),
        expected,
    )


def test_feature_separation_and_drift(spark):
    cases = enumerate(((1.0, 0), (2.0, 0), (2.0, 1), (4.0, 1)))
    features_df = add_features(
        make_df(
            spark,
            [
                payment(seq, nav_speed=speed, is_fraud=label)
                for seq, (speed, label) in cases
            ],
        )
    )
    separation_df = monitoring.compute_feature_separation(features_df)
    drift_df = monitoring.compute_feature_drift(features_df, START + 2 * HOUR)
    assert_same_rows(
        separation_df.filter("feature = 'nav_speed'"), [("nav_speed", 3.0, 1.5, 0.875)]
    )
    assert_same_rows(
        drift_df.filter("feature = 'nav_speed'"), [("nav_speed", 1.5, 3.0, 0.5)]
    )


def test_find_duplicate_rows_returns_full_groups_and_ignores_null_keys(spark):
    keys = [(1, START)] * 3 + [
        (2, START),
        (None, START),
        (None, START),
        (1, None),
        (1, None),
    ]
    payments_df = make_df(
        spark,
        [
            payment(seq, user_id=user_id, event_time=ts)
            for seq, (user_id, ts) in enumerate(keys)
        ],
    )
    result_df = find_duplicate_rows(payments_df, ["user_id", "event_time"]).select(
        "seq", "group_size"
    )
    assert_same_rows(result_df, [(0, 3), (1, 3), (2, 3)])


def test_deduplication_keeps_earliest_row_per_transaction(spark):
    keys = [
        ("a", None),
        ("a", START + HOUR),
        ("a", START),
        ("a", START),
        (None, START),
        (None, START),
    ]
    rows = [
        payment(seq, transaction_id=tx_id, event_time=ts)
        for seq, (tx_id, ts) in enumerate(keys)
    ]
    assert_same_rows(
        deduplicate_transactions(make_df(spark, rows)).select("seq", "repeats"),
        [(2, 3), (4, 0), (5, 0)],
    )


def test_device_activity_features(spark):
    events = [(0, 1, 10), (0.5, 2, 10), (1, 2, 10), (25, 3, 10), (25, 3, None)]
    rows = [
        payment(
            seq, event_time=START + hours * HOUR, user_id=user_id, device_id=device_id
        )
        for seq, (hours, user_id, device_id) in enumerate(events)
    ]
    result_df = add_history_features(
        make_df(spark, rows), DEVICE_ACTIVITY_FEATURES, keys=["device_id"]
    ).select("seq", *DEVICE_ACTIVITY_FEATURES)
    assert_same_rows(result_df, [(0, 1, 1), (1, 2, 2), (2, 2, 2), (3, 1, 2), (4, 0, 0)])


def test_speed_zscores_use_prior_payments_as_baseline(spark):
    rows = [
        payment(seq, typing_speed=speed)
        for seq, speed in enumerate((0.1, math.nan, 0.1, 3.1, 2.1))
    ]
    result_df = compute_speed_zscores(make_df(spark, rows)).select(
        "seq", "typing_count", "typing_mean", "typing_z"
    )
    expected = [
        (0, 0, None, None),
        (1, 1, 0.1, None),
        (2, 1, 0.1, None),
        (3, 2, 0.1, None),
        (4, 3, 1.1, 3**-0.5),
    ]
    assert_same_rows(result_df, expected)


def test_known_fraud_is_counted_only_between_verdict_and_reversal(spark):
    verdicts = [
        (i, "t0", START + hours * HOUR, i % 2, None)
        for i, hours in enumerate((1, 1, 3))
    ]
    payments_df = make_df(
        spark, [payment(seq, user_id=2 if seq == 3 else 1) for seq in range(5)]
    )
    result_df = count_known_fraud(
        payments_df, make_df(spark, verdicts, to_ddl(VERDICT_COLUMNS))
    )
    assert_same_rows(result_df, [(0, 0, 0), (1, 0, 0), (2, 1, 1), (3, 0, 1), (4, 0, 0)])


def test_imputes_user_lower_median_with_global_fallback(spark):
    user_speeds = [
        (1, 1.0),
        (1, 2.0),
        (1, None),
        (2, 7.0),
        (None, 8.0),
        (None, 9.0),
        (3, math.inf),
        (None, None),
    ]
    payments_df = make_df(
        spark,
        [
            payment(seq, user_id=user_id, nav_speed=speed)
            for seq, (user_id, speed) in enumerate(user_speeds)
        ],
    )
    result_df = (
        impute_user_medians(payments_df)
        .filter("imputed = 1")
        .select("seq", "nav_speed_filled")
    )
    assert_same_rows(result_df, [(2, 1.0), (6, 7.0), (7, 7.0)])


def test_permutation_importance_distinguishes_no_effect_from_small_effect(spark):
    def make_stump(feature, threshold, value_above):
        return [
            Node(feature, threshold, yes_child=1, no_child=2),
            Node(leaf_value=0.0),
            Node(leaf_value=value_above),
        ]

    payments_df = make_df(
        spark,
        [
            payment(seq, typing_speed=3.0 + seq % 2, is_fraud=seq % 2)
            for seq in range(400)
        ],
    )
    model = Forest(
        [make_stump("typing_speed", 3.5, 0.001), make_stump("hour", 99.0, 20.0)]
    )
    auc_drops = {
        row.feature: row.auc_drop
        for row in permutation_importance(add_features(payments_df), model).collect()
    }
    assert (auc_drops["hour"], auc_drops["typing_speed"]) == (
        0,
        pytest.approx(0.5, abs=0.08),
    )


def test_anomaly_score_increases_for_more_extreme_outliers(spark):
    def make_signals_df(values):
        return make_df(
            spark,
            [(value,) * len(SIGNALS) for value in values],
            to_ddl(dict.fromkeys(SIGNALS, "double")),
        )

    baseline = AnomalyBaseline.fit(make_signals_df(map(float, range(100))))
    scores = dict(
        baseline.score(make_signals_df([-1e9, -500.0, 50.0, 500.0, 501.0]))
        .select("amount", "anomaly_score")
        .collect()
    )
    assert scores[-1e9] > scores[-500] > scores[50] < scores[500] < scores[501]


def test_user_baseline_includes_device_but_excludes_amount_at_30_day_boundary(spark):
    events = enumerate(
        [(-31, 1, 90.0), (-30, 2, 70.0), (-1, 3, 4.0), (0, 3, 2.0), (1, 4, 50.0)]
    )
    rows = [
        payment(seq, event_time=START + days * DAY, device_id=device_id, amount=amount)
        for seq, (days, device_id, amount) in events
    ]
    payments_df = make_df(
        spark,
        [
            *rows,
            payment(5, user_id=None, event_time=START),
            payment(6, event_time=None),
        ],
    )
    assert_same_rows(
        compute_user_baselines(payments_df, START), [(1, 4, START, 1, 2, 3.0, 2)]
    )


def test_devices_are_ranked_by_first_use_with_null_timestamps_last(spark):
    next_day = START + DAY
    events = enumerate(
        [
            (1, 9, START, 0),
            (1, 9, next_day, 1),
            (1, 8, next_day, None),
            (1, 7, None, 0),
            (2, 9, next_day, 0),
        ]
    )
    rows = [
        payment(
            seq, user_id=user_id, device_id=device_id, event_time=ts, is_fraud=label
        )
        for seq, (user_id, device_id, ts, label) in events
    ]
    expected = [
        (1, 9, 1, START, next_day, 2, 1, 2),
        (1, 8, 2, next_day, next_day, 1, 0, 1),
        (1, 7, 3, None, None, 1, 0, 1),
        (2, 9, 1, next_day, next_day, 1, 0, 2),
    ]
    assert_same_rows(
        summarize_device_history(
            make_df(spark, [*rows, payment(5, user_id=None, device_id=9)])
        ),
        expected,
    )


def test_daily_quality_counts_duplicate_on_event_date_of_later_arrival(spark):
    events = enumerate(
        [
            ("a", START + DAY, 1.0),
            ("a", START, math.nan),
            (None, START, None),
            (None, None, 1.0),
        ]
    )
    rows = [
        payment(seq, transaction_id=tx_id, event_time=ts, amount=amount)
        for seq, (tx_id, ts, amount) in events
    ]
    expected = [
        (START.date(), 2, 2, 1),
        ((START + DAY).date(), 1, 0, 0),
        (None, 1, 0, 0),
    ]
    assert_same_rows(quality.daily_quality(make_df(spark, rows), ["amount"]), expected)


def test_review_queue_breaks_ties_by_arrival_order_and_keeps_unmatched_scores(spark):
    next_day = START + DAY
    scores = [
        (3, START, 0.7),
        (2, START, 0.7),
        (9, START, 0.9),
        (1, START, 0.1),
        (5, next_day, 0.2),
        (4, next_day, 0.2),
    ]
    scored_df = make_df(
        spark, scores, "seq bigint, scored_at timestamp_ntz, model_score double"
    )
    expected = [
        (START.date(), 1, 9, 0.9, None, None, None, None),
        (START.date(), 2, 2, 0.7, "t2", 1, 20.0, "books"),
        (next_day.date(), 1, 4, 0.2, "t4", 1, 20.0, "books"),
    ]
    assert_same_rows(
        monitoring.review_queue(scored_df, make_df(spark, map(payment, range(6))), 0.5),
        expected,
    )


def test_only_latest_decided_verdict_overrides_logged_label(spark):
    verdict_rows = [
        ("t1", START, 1),
        ("t1", START, 0),
        ("t2", START, None),
        ("t4", START, 1),
        ("t4", None, 0),
    ]
    verdicts_df = make_df(
        spark,
        [(i, *row, None) for i, row in enumerate(verdict_rows)],
        to_ddl(VERDICT_COLUMNS),
    )
    labelled_df = with_current_labels(
        make_df(spark, ROWS, SCORED_SCHEMA),
        make_df(spark, map(payment, range(6))),
        verdicts_df,
    )
    expected = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, None, 1), (5, 0, 0), (6, 1, 1)]
    assert_same_rows(labelled_df.select("seq", "logged", "current"), expected)
    roc_auc_df = monitoring.compare_label_sets(
        labelled_df, ["logged", "current"]
    ).select("roc_auc")
    assert_same_rows(roc_auc_df, [(3.5 / 6,), (2.5 / 9,)])


def test_summary_statistics_handle_missing_values(spark):
    events = enumerate(
        [
            (1, START, 1, 5.0),
            (1, START + DAY, 0, math.nan),
            (2, START + HOUR, 0, None),
            (None,) * 4,
        ]
    )
    rows = [
        payment(seq, user_id=user_id, event_time=ts, is_fraud=label, amount=amount)
        for seq, (user_id, ts, label, amount) in events
    ]
    payments_df = make_df(spark, rows)
    assert_same_rows(
        breakdowns.class_balance(payments_df), [(0, 2, 2 / 3), (1, 1, 1 / 3)]
    )
    assert_same_rows(breakdowns.hourly_volume(payments_df), [(0, 2), (1, 1)])
    assert_same_rows(quality.table_shape(payments_df), [(4, 15)])
    assert_same_rows(quality.count_distinct_entities(payments_df), [(2, 1)])
    assert_same_rows(quality.fraud_rate(payments_df), [(1 / 3,)])
    missing_counts = {
        "user_id": 1,
        "event_time": 1,
        "is_fraud": 1,
        "amount": 3,
        "fraud_type": 4,
    }
    assert_same_rows(quality.missing_by_column(payments_df), missing_counts.items())
