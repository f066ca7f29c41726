"""Test that each approximate aggregation stays within its documented error bound."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import sketches
from riskloom.operators.metrics import compute_auc_metrics
from riskloom.queries import estimates
from riskloom.queries.tables import read_logged_scores, read_raw_payments
from riskloom.schema import SCORE_LOG_COLUMNS, to_ddl
from tests.comparison import assert_same_rows
from tests.made_up import DAY, START, make_df, payment


@pytest.fixture(scope="module")
def payments(spark, medium_data) -> pd.DataFrame:
    return read_raw_payments(spark, medium_data).toArrow().to_pandas()


def test_approx_distinct_entities(spark, medium_data, payments):
    days = payments.event_time.dt.strftime("%Y-%m-%d")
    payments_by_period = {
        "all": payments,
        **dict(list(payments.groupby(days))),
        **dict(list(payments.groupby(days.str[:7]))),
    }
    actual = estimates.approx_distinct_entities(spark, medium_data).collect()

    assert sorted(row.period for row in actual) == sorted(payments_by_period)
    for period, row_count, *approx_counts in actual:
        assert row_count == len(payments_by_period[period])
        assert approx_counts == pytest.approx(
            payments_by_period[period][["user_id", "device_id"]].nunique().tolist(),
            rel=0.05,
            abs=3,
        )


def test_approx_rolling_devices(spark, medium_data, payments):
    dated_payments = payments.dropna(subset=["user_id", "event_time"]).assign(
        day=lambda pdf: pdf.event_time.dt.date
    )
    devices_by_user_day = (
        dated_payments.groupby(["user_id", "day"])
        .device_id.agg(lambda ids: set(ids.dropna()))
        .to_dict()
    )
    actual = estimates.approx_rolling_devices(spark, medium_data).collect()

    assert {(user, day) for user, day, _ in actual} == devices_by_user_day.keys()
    for user, day, estimate in actual:
        exact_devices = set().union(
            *(
                devices_by_user_day.get((user, day - days_ago * DAY), ())
                for days_ago in range(30)
            )
        )
        assert estimate == pytest.approx(
            len(exact_devices), rel=0.05, abs=1 if exact_devices else 0
        )


def test_approx_quantiles(spark, medium_data, payments):
    actual = estimates.approx_quantiles_by_label(spark, medium_data).collect()
    assert len(actual) == 4 * 2 * 5
    for name, label, pct, count, estimate in actual:
        values = (
            payments.fillna({"amount": 0})
            .loc[payments.is_fraud == label, name]
            .dropna()
        )
        assert count == len(values)
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * count - 1


def test_approx_top_threshold(spark, medium_data):
    scores = np.array(
        [row.model_score for row in read_logged_scores(spark, medium_data).collect()]
    )
    row_count, threshold, alert_count = estimates.approx_top_threshold(
        spark, medium_data
    ).first()
    rank_tolerance = 0.0002 * row_count + 2

    assert (row_count, alert_count) == (len(scores), (scores >= threshold).sum())
    assert threshold in scores
    assert (
        (scores > threshold).sum() - rank_tolerance
        <= row_count // 100
        <= alert_count + rank_tolerance
    )


@pytest.mark.parametrize(
    "score",
    [
        "rand(1) + 0.3 * is_fraud",
        "0.5 + (rand(1) + 0.3 * is_fraud) * 1e-9",
        "if(id % 3 = 0, -0D, floor(rand(1) * 4 + is_fraud))",
    ],
    ids=["spread", "crowded", "tied"],
)
def test_binned_auc_approximates_exact_auc_across_score_distributions(spark, score):
    labelled_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "id", "int(rand(0) < 0.1) AS is_fraud"
    )
    scored_df = labelled_df.selectExpr("is_fraud", f"double({score}) AS model_score")
    assert tuple(
        sketches.compute_binned_auc_metrics(scored_df).first()
    ) == pytest.approx(tuple(compute_auc_metrics(scored_df).first()), abs=0.002)


def test_approx_auc_on_score_log(spark, medium_data):
    exact = compute_auc_metrics(read_logged_scores(spark, medium_data)).first()
    assert tuple(
        estimates.approx_ranking_areas(spark, medium_data).first()
    ) == pytest.approx(tuple(exact), abs=0.002)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 900 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3 ELSE id END"
    df = spark.range(0, 630_000, 1, 6).selectExpr(
        f"{user_id_expr} AS user_id", "CAST(NULL AS bigint) AS device_id"
    )
    actual = {
        (entity, entity_id): estimate
        for entity, entity_id, estimate in sketches.find_heavy_hitters(df).collect()
    }
    assert actual == pytest.approx(
        {("user", -1): 210_000, ("user", -2): 700}, abs=0.0005 * 630_000
    )


def test_heavy_hitters_on_stored_payments(spark, medium_data, payments):
    actual = estimates.approx_busiest_entities(spark, medium_data).collect()
    for entity in ("user", "device"):
        frequencies = payments[f"{entity}_id"].value_counts(normalize=True)
        reported_ids = {row.entity_id for row in actual if row.entity == entity}
        assert (
            set(frequencies[frequencies > 0.001].index)
            <= reported_ids
            <= set(frequencies[frequencies >= 0.0005].index)
        )


def test_null_ids_and_empty_input(spark):
    null_ids_df = make_df(
        spark,
        [
            payment(0, device_id=None),
            payment(1, event_time=None, user_id=None, device_id=None),
        ],
    )
    assert_same_rows(
        sketches.distinct_entities_by_period(null_ids_df),
        [("2024-01-01", 1, 1, 0), ("2024-01", 1, 1, 0), ("all", 2, 1, 0)],
    )
    assert_same_rows(
        sketches.rolling_devices_by_day(null_ids_df), [(1, START.date(), 0)]
    )
    assert_same_rows(
        sketches.distinct_entities_by_period(make_df(spark, [])), [("all", 0, 0, 0)]
    )
    assert sketches.find_heavy_hitters(make_df(spark, [])).collect() == []

    empty_scores_df = make_df(spark, [], to_ddl(SCORE_LOG_COLUMNS))
    assert_same_rows(sketches.estimate_top_threshold(empty_scores_df), [(0, None, 0)])
    assert_same_rows(
        sketches.compute_binned_auc_metrics(empty_scores_df), [(0, 0, None, None)]
    )
