"""Test column expressions on boundary values and edge cases."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from riskloom.functions import amounts, parsing, rules, times
from tests.made_up import make_df


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(column_fn("value")).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


@pytest.mark.parametrize(
    ("rule", "values_by_points"),
    [
        (rules.typing_points, [(2, 4, None), (1, 1.99, 4.01, 6), (0, 0.99, 6.01)]),
        (rules.nav_points, [(0.3, 0.6), (0.1, 0.29, 0.61, 1), (0, 0.09, 1.01)]),
        (rules.geo_points, [(-1, 0, 50), (50.01, 1000), (1000.01,)]),
        (rules.amount_points, [(1, None), (1.01, 2), (2.01,)]),
        (rules.velocity_1h_points, [(2,), (3, 5), (6,)]),
        (rules.velocity_24h_points, [(20,), (21, 1000)]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_values_on_rule_thresholds_get_the_lower_score(spark, rule, values_by_points):
    expected = {
        value: points
        for points, values in enumerate(values_by_points)
        for value in values
    }
    assert_maps(spark, rule, expected, "double")


def test_parse_number(spark):
    valid = {"1e3": 1000, " -9.25 ": -9.25, "+.5": 0.5, "5.": 5, "1E-2": 0.01, "0": 0}
    # Synthetic malformed values.
    invalid = (
        None,
        "",
        "x",
        "NaN",
        "inf",
        "Infinity",
        "1,200",
        "12d",
        "1f",
        "0x10",
        "$4",
        "1e999",
        "４２",
        ".",
        "1\n",
        "\t1",
    )
    assert_maps(spark, parsing.parse_number, {**valid, **dict.fromkeys(invalid)})


def test_parse_integer_and_label(spark):
    valid = {
        "1001.0": 1001,
        " 001001 ": 1001,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
    }
    invalid = (None, "", "1.5", "1.00", "1e3", "9223372036854775808", "unknown", "１")
    assert_maps(spark, parsing.parse_integer, {**valid, **dict.fromkeys(invalid)})
    assert_maps(
        spark,
        parsing.parse_label,
        {"0": 0, "1.0": 1, "-0": 0, "2": None, "4294967297": None, "true": None},
    )


def test_parse_time(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2023-03-12T02:30:00Z ": datetime(2023, 3, 12, 2, 30),
        "2023-08-01 00:10:00.000001+05:30": datetime(2023, 7, 31, 18, 40, 0, 1),
        "2023-08-01T23:00:00.5-00:30": datetime(2023, 8, 1, 23, 30, 0, 500000),
    }
    # Synthetic malformed values.
    invalid = (
        *(
            None,
            "junk",
            "2023",
            "05/08/2023",
            "1696240800",
            "2023-02-29",
            "0000-01-01",
            "2023-8-1",
            "2023-08-01Z",
        ),
        *(
            "2023-08-01 24:00:00",
            "2023-08-01 10:00",
            "2023-08-01 10:00:60",
            "2023-08-01 10:00:00.1234567",
        ),
    )
    assert_maps(spark, parsing.parse_time, {**valid, **dict.fromkeys(invalid)})


def test_parse_time_with_custom_format(spark):
    without_timezone = {
        "12/03/2023 02:30": datetime(2023, 3, 12, 2, 30),
        "31/02/2023 00:00": None,
    }
    assert_maps(
        spark,
        lambda text: parsing.parse_time_as(text, "dd/MM/yyyy HH:mm"),
        without_timezone,
    )
    with_timezone = {"12/03/2023 02:30 +02:00": datetime(2023, 3, 12, 0, 30)}
    assert_maps(
        spark,
        lambda text: parsing.parse_time_as(text, "dd/MM/yyyy HH:mm XXX"),
        with_timezone,
    )


def test_missing_value_markers_require_exact_match(spark):
    unchanged = {text: text for text in (" NA", "na", "NONE", "0")}
    assert_maps(
        spark,
        parsing.marker_to_null,
        {**dict.fromkeys(parsing.MISSING_MARKERS), **unchanged},
    )


def test_split_csv_line(spark):
    long_text = 'say "a, b" ' * 20_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","""",c\\,""': ["a,b", '"', "c\\", ""],
        ',"x",': ["", "x", ""],
        '5" nail, b': ['5" nail', " b"],
        '1,"' + long_text.replace('"', '""') + '"': ["1", long_text],
    }
    assert_maps(spark, parsing.split_csv_line, expected)


def test_calendar_features_ignore_session_timezone(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2024, 1, 1, 23, 59, 59, 999999),
        datetime(1969, 12, 27, 0, 0, 0, 1),
        None,
    ]
    assert evaluate(spark, times.hour_of_day, timestamps, "timestamp_ntz") == [
        2,
        23,
        0,
        None,
    ]
    assert evaluate(spark, times.day_of_week, timestamps, "timestamp_ntz") == [
        6,
        0,
        5,
        None,
    ]
    assert evaluate(spark, times.is_weekend, timestamps, "timestamp_ntz") == [
        1,
        0,
        1,
        0,
    ]
    assert evaluate(spark, times.start_of_hour, timestamps[:1], "timestamp_ntz") == [
        datetime(2023, 3, 12, 2)
    ]


def test_epoch_microseconds_are_exact_in_any_year(spark):
    timestamps = (
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2023, 11, 5, 1, 30),
        datetime.max,
    )
    expected = {ts: times.to_micros(ts - datetime(1970, 1, 1)) for ts in timestamps}
    assert_maps(spark, times.epoch_micros, expected, "timestamp_ntz")


def test_timezone_aware_run_time_is_converted_to_utc():
    assert (
        times.format_utc(datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=3))))
        == "2023-12-31 23:00:00"
    )


def test_amount_features_are_null_where_undefined(spark):
    assert_maps(
        spark,
        amounts.log_amount,
        {-2.0: None, -1.0: None, 0.0: 0.0, 1.0: math.log(2)},
        "double",
    )
    assert_maps(
        spark,
        lambda mean: amounts.amount_ratio(lit(2.0), mean),
        {-1e-6: None, 0.0: 2e6},
        "double",
    )
    assert_maps(spark, amounts.is_amount_spike, {5.0: 0, 5.01: 1, None: 0}, "double")
