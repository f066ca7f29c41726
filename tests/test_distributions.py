"""Test quartiles, histograms and correlations against hand-computed results."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.distributions import (
    box_stats,
    describe,
    histogram,
    log_histogram,
)
from tests.comparison import assert_same_rows
from tests.made_up import make_df


def test_quartiles_are_interpolated(spark, whole_or_sliced):
    df = make_df(
        spark,
        [(1, 1, None), (2, 2, None), (3, 3, None), (4, 4, None), (None, 100, None)],
        "a int, b int, c int",
    )
    expected = [
        ("a", 4, 2.5, 1.290994, 1.0, 1.75, 2.5, 3.25, 4.0),
        ("b", 5, 22.0, 43.617657, 1.0, 2.0, 3.0, 4.0, 100.0),
        ("c", 0, *[None] * 7),
    ]
    assert_same_rows(describe(df, ["a", "b", "c"]), expected, tolerance=1e-6)


def test_whiskers_end_at_last_value_within_iqr_fences(spark):
    df = make_df(
        spark,
        [(value, 1) for value in (1.0, 2.0, 3.0, 4.0, 100.0, math.nan)],
        "x double, is_fraud int",
    )
    assert_same_rows(box_stats(df, ["x"]), [("x", 1, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)])


def test_histogram_keeps_empty_bins_and_pads_range_of_constant_columns(spark):
    df = make_df(spark, [(0, 7), (2, 7), (3, 7)], "x int, constant int")
    bin_rows = (
        histogram(df, ["x", "constant"], bins=3).orderBy("feature", "bin_no").collect()
    )
    assert [row.row_count for row in bin_rows] == [0, 3, 0, 1, 0, 2]
    assert (bin_rows[0].lower_edge, bin_rows[2].upper_edge) == (6.5, 7.5)


def test_log_histogram_skips_non_positive_and_infinite_values(spark):
    amounts_df = make_df(
        spark,
        [(value,) for value in (-5.0, 0.0, math.inf, 1.0, 10.0, 100.0)],
        "amount double",
    )
    assert_same_rows(
        log_histogram(amounts_df, bins=2), [(0, 1.0, 10.0, 1), (1, 10.0, 100.0, 2)]
    )


def test_correlations_drop_nulls_pairwise(spark):
    rows = [(1, 2, 0.1), (2, 1, 0.1), (3, 4, 0.1), (4, 3, 0.1), (100, None, 9.0)]
    matrix_df = correlation_matrix(
        make_df(spark, rows, "a int, b int, c double").repartition(3), ["a", "b", "c"]
    )
    actual = {(a, b): (count, value) for a, b, count, value in matrix_df.collect()}
    assert actual["a", "b"] == (4, pytest.approx(0.6))
    assert actual["b", "c"] == (4, None)
    assert actual["c", "c"] == (5, pytest.approx(1.0))


def test_correlations_are_symmetric_and_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(0)
    values = np.rint(rng.normal(size=(30_000, 3)) @ rng.normal(size=(3, 3)) * 64) / 64
    values[rng.random(values.shape) < 0.1] = np.nan
    shifted_df = make_df(
        spark, (values + 1e12).tolist(), "a double, b double, c double"
    ).repartition(2)

    actual = {
        (a, b): value
        for a, b, _, value in correlation_matrix(shifted_df, list("abc")).collect()
    }
    assert actual == pytest.approx(
        pd.DataFrame(values, columns=list("abc")).corr().stack().to_dict(), abs=1e-5
    )
    assert all(actual[a, b] == actual[b, a] for a, b in actual)
