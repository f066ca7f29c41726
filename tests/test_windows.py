"""Test trailing-window features, with and without slicing, against hand-computed values and a brute-force reference."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import windows
from riskloom.operators.cleaning import clean_payments
from riskloom.operators.features import add_features
from riskloom.operators.slicing import SLICE_COL, plan_slices
from riskloom.queries.tables import RUN_TIME
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import (
    DAY,
    HOUR,
    START,
    TICK,
    make_df,
    make_edge_case_payments,
    payment,
    tiny_slices,
)

FEATURES = (
    "seq",
    "tx_count_1d",
    "avg_amount_30d",
    "unique_devices_30d",
    "velocity_1h",
    "velocity_24h",
)

EDGE_SCHEMA = "seq bigint, user_id bigint, event_time timestamp_ntz, device_id bigint, amount double"
# Each case pairs a payment with its expected count, mean amount, distinct devices, and 1h and 24h velocities.
BOUNDARY_CASES = [
    ((1, 1, datetime(2024, 1, 1, 0, 0), 10, 10.0), (1, 10.0, 1, 1, 1)),
    ((2, 1, datetime(2024, 1, 1, 0, 30), 11, 20.0), (2, 15.0, 2, 2, 2)),
    ((3, 1, datetime(2024, 1, 1, 1, 0), 11, 30.0), (3, 20.0, 2, 2, 3)),
    ((4, 1, datetime(2024, 1, 2, 0, 0), None, 40.0), (4, 25.0, 2, 1, 3)),
    ((5, 1, datetime(2024, 1, 31, 0, 0), 12, 110.0), (5, 50.0, 3, 1, 1)),
    ((6, 2, datetime(2024, 1, 6, 12, 0), 20, 10.0), (1, 10.0, 1, 1, 1)),
    ((7, 2, datetime(2024, 1, 6, 12, 10), 21, 20.0), (2, 15.0, 3, 2, 2)),
    ((8, 2, datetime(2024, 1, 6, 12, 10), 22, 60.0), (3, 30.0, 3, 2, 2)),
    ((9, 2, datetime(2024, 1, 6, 12, 20), 20, 30.0), (4, 30.0, 3, 4, 4)),
    ((10, None, datetime(2024, 1, 6, 12, 20), 20, 30.0), (None, 0.0, 0, 0, 0)),
]


def compute_features(spark, payments):
    return add_features(clean_payments(make_df(spark, payments), RUN_TIME)).select(
        *FEATURES
    )


def test_operators_handle_window_boundaries_and_ties(spark):
    result_df = make_df(spark, [row for row, _ in BOUNDARY_CASES], EDGE_SCHEMA)
    for operator in (
        windows.running_count,
        windows.rolling_mean,
        windows.rolling_distinct,
        windows.velocity_1h,
        windows.velocity_24h,
    ):
        result_df = result_df.transform(operator)
    assert_same_rows(
        result_df.select(*FEATURES),
        [(row[0], *expected) for row, expected in BOUNDARY_CASES],
    )


def test_closed_option_controls_left_boundary_inclusion(spark):
    payments_df = make_df(spark, [row for row, _ in BOUNDARY_CASES], EDGE_SCHEMA)
    result_df = windows.rolling_distinct(
        windows.rolling_mean(payments_df, closed="both"), closed="right"
    )
    assert tuple(
        result_df.filter("seq = 5")
        .select("avg_amount_30d", "unique_devices_30d")
        .first()
    ) == (42.0, 2)
    with pytest.raises(ValueError, match="closed"):
        windows.rolling_mean(payments_df, closed="left")


def test_features_match_brute_force_on_edge_cases(spark, whole_or_sliced):
    payments = make_edge_case_payments(400)
    assert_same_rows(
        compute_features(spark, payments),
        brute_force.compute_history_features(payments),
    )


def test_features_match_brute_force_with_hundreds_of_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 100)
    payments = make_edge_case_payments(400, seed=2)
    with tiny_slices(session):
        assert_same_rows(
            compute_features(session, payments),
            brute_force.compute_history_features(payments),
        )


def test_extreme_amounts_affect_only_their_own_windows(spark, whole_or_sliced):
    amounts = [1e300, 3e299, 7e298, 0.1, 0.2, 0.3, 0.01, -0.01, 1 / 3]
    day_offsets = [0, 1, 2, 3, 40, 41, 80, 81, 120]
    payments = [
        payment(seq, amount=amount, event_time=START + day * DAY)
        for seq, (amount, day) in enumerate(zip(amounts, day_offsets))
    ]
    assert_same_rows(
        compute_features(spark, payments),
        brute_force.compute_history_features(payments),
        tolerance=1e-11,
    )


def test_expired_extreme_amount_leaves_no_rounding_error_in_later_large_mean(
    spark, whole_or_sliced
):
    amounts = [1e30, 2e9, 9.2e18, 2_000_000_400.25, -1.7e308, -3e12, 5.0]
    payments = [
        payment(seq, amount=amount, event_time=START + 90 * seq * DAY)
        for seq, amount in enumerate(amounts)
    ]
    assert_same_rows(
        compute_features(spark, payments).select("seq", "avg_amount_30d"),
        enumerate(amounts),
        tolerance=1e-15,
    )


def test_mathematically_equal_means_compare_equal(spark):
    histories = [[10.1], [10.0, 10.1, 10.2], [50_000.1, 30.5, -50_000.3]]
    user_amounts = [
        (user_id, amount)
        for user_id, history in enumerate(histories)
        for amount in history
    ]
    payments = [
        payment(seq, user_id=user_id, amount=amount)
        for seq, (user_id, amount) in enumerate(user_amounts)
    ]
    mean_by_seq = dict(
        compute_features(spark, payments).select("seq", "avg_amount_30d").collect()
    )
    assert mean_by_seq[0] == mean_by_seq[3] == mean_by_seq[6] == 10.1


def test_features_are_identical_regardless_of_slicing_and_input_order(spark):
    payments = [
        {**row, "amount": row["seq"] * 1.37}
        for row in make_edge_case_payments(300, seed=1)
    ]
    unsliced_rows = compute_features(spark, payments).collect()
    with tiny_slices(spark):
        assert_same_rows(
            compute_features(spark, payments[::-1]), unsliced_rows, tolerance=0
        )


event_times = st.builds(
    lambda months, days, hours, ticks: START
    + 30 * months * DAY
    + days * DAY
    + hours * HOUR
    + ticks * TICK,
    *[st.integers(0, max_value) for max_value in (2, 1, 1, 2)],
)
payment_histories = st.lists(
    st.fixed_dictionaries(
        {
            "user_id": st.sampled_from([1, 1, 2, None]),
            "event_time": st.none() | event_times,
            "device_id": st.none() | st.integers(0, 3),
            "amount": st.none()
            | st.integers(-10_000, 10_000).map(lambda cents: cents / 100),
        }
    ),
    min_size=25,
    max_size=60,
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(payment_histories)
def test_sliced_features_match_brute_force_on_generated_histories(spark, history):
    payments = [payment(seq, **row) for seq, row in enumerate(history)]
    with tiny_slices(spark):
        assert_same_rows(
            compute_features(spark, payments),
            brute_force.compute_history_features(payments),
        )


def test_supports_string_keys_and_overwrites_stale_features(spark, sliced):
    rows = [(seq, "guest", START, f"device-{seq % 3}", 1.0, 99) for seq in range(12)]
    schema = "seq bigint, user_id string, event_time timestamp_ntz, device_id string, amount double, velocity_1h int"
    result_df = add_features(
        clean_payments(make_df(spark, rows, schema), RUN_TIME)
    ).select(*FEATURES)
    assert_same_rows(result_df, [(seq, seq + 1, 1.0, 3, 6, 6) for seq in range(12)])


def test_hot_key_with_single_timestamp_is_split_into_balanced_slices(spark, sliced):
    skewed_df = spark.range(96_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, 0, id) AS user_id", "0L AS moment"
    )
    slice_plan = plan_slices(skewed_df, ["user_id"], ["moment", "seq"])
    max_slice_size = (
        slice_plan.assign(skewed_df)
        .groupBy("user_id", SLICE_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 96_000 / 16
    assert skewed_df.filter(slice_plan.is_busy()).count() == 32_000
