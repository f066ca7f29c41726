"""Test schema conformance and cleaning of raw payments."""

import math
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from riskloom.functions.rules import geo_points, typing_points
from riskloom.operators import quality
from riskloom.operators.cleaning import (
    clean_for_profiling,
    clean_payments,
    parse_event_time,
    select_numeric,
)
from riskloom.operators.features import score_by_rules
from riskloom.queries.tables import RUN_TIME
from riskloom.schema import REQUIRED_COLUMNS, RULE_SCORE
from tests.made_up import make_df, payment


def test_missing_columns_are_defaulted_and_logged(spark, caplog):
    cleaned_df = clean_payments(
        make_df(spark, [(5.0, "kept")], "amount double, `memo.text` string"), RUN_TIME
    )

    assert {
        name: dict(cleaned_df.dtypes)[name] for name in REQUIRED_COLUMNS
    } == REQUIRED_COLUMNS
    row = cleaned_df.first()
    assert (row.event_time, row.user_id, row.channel, row.is_fraud, row.amount) == (
        RUN_TIME,
        0,
        "0",
        0,
        5.0,
    )
    assert row["memo.text"] == "kept"
    assert len(caplog.records) == len(REQUIRED_COLUMNS) - 1


def test_missing_speed_columns_score_four_points(spark):
    without_speeds_df = make_df(spark, [payment(1)]).drop("typing_speed", "nav_speed")
    assert (
        score_by_rules(clean_payments(without_speeds_df, RUN_TIME)).first()[RULE_SCORE]
        == 4
    )


def test_scoring_accepts_custom_rules_and_weights(spark):
    cleaned_df = clean_payments(
        make_df(spark, [payment(1, typing_speed=9.0, geo_distance_km=60.0)]), RUN_TIME
    )
    assert (
        score_by_rules(
            cleaned_df, [replace(typing_points, weight=0.25), geo_points]
        ).first()[RULE_SCORE]
        == 1.5
    )


def test_nulls_are_filled_for_scoring_but_preserved_for_profiling(spark):
    missing_values = {
        "transaction_id": None,
        "event_time": None,
        "amount": math.inf,
        "nav_speed": None,
        "is_fraud": None,
    }
    raw_df = make_df(spark, [payment(1, **missing_values)])
    assert tuple(clean_payments(raw_df, RUN_TIME).select(*missing_values).first()) == (
        "nan",
        RUN_TIME,
        0.0,
        0.0,
        None,
    )
    assert tuple(clean_for_profiling(raw_df).select(*missing_values).first()) == (
        None,
        None,
        0.0,
        None,
        None,
    )


def test_mismatched_column_types_are_cast(spark):
    schema = """
        transaction_id int, event_time timestamp, user_id string, amount string, nav_speed float, is_fraud boolean"""
    raw_df = make_df(
        spark,
        [(7, datetime(2023, 11, 5, 6, 30, tzinfo=UTC), "u-1", "12d", 0.5, True)],
        schema,
    )
    cleaned_df = clean_payments(raw_df, RUN_TIME).select(*raw_df.columns)
    assert tuple(cleaned_df.first()) == (
        "7",
        datetime(2023, 11, 5, 6, 30),
        "u-1",
        0.0,
        0.5,
        1,
    )


def test_parse_event_time_with_custom_format(spark):
    raw_df = make_df(spark, [("01/02/2024",), ("junk",)], "event_time string")
    parsed_df = parse_event_time(raw_df, datetime(2020, 1, 1), "dd/MM/yyyy")
    assert [event_time for (event_time,) in parsed_df.collect()] == [
        datetime(2024, 2, 1),
        datetime(2020, 1, 1),
    ]


def test_profiling_raises_on_missing_required_column(spark):
    with pytest.raises(ValueError, match="amount"):
        clean_for_profiling(make_df(spark, []).drop("amount"))


def test_select_numeric_excludes_id_columns(spark):
    assert select_numeric(
        make_df(spark, [], "user_id bigint, amount double, channel string")
    ).columns == ["amount"]


def test_individual_data_quality_metrics(spark):
    rows = [
        payment(1, transaction_id="a"),
        payment(2, transaction_id="a", is_fraud=1, device_id=None, amount=math.nan),
    ]
    payments_df = make_df(
        spark, [*rows, payment(3, transaction_id="a", is_fraud=None, user_id=2)]
    )

    assert tuple(quality.duplicate_transactions(payments_df).first()) == (2,)
    assert tuple(quality.count_distinct_entities(payments_df).first()) == (2, 1)
    assert tuple(quality.missing_totals(payments_df).first()) == (6, 4)
    assert tuple(quality.fraud_rate(payments_df).first()) == (0.5,)
