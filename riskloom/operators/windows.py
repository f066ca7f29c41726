"""Per-payment features computed over each user's history.

The features are exact, cost no more than a sort, and do not depend on how the input is partitioned. Any
number of them share a single shuffle when they are added in one call to `add_history_features`.
Payments with a null user have no history: their counts and means are 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.times import DAY, HOUR, epoch_micros, to_micros
from riskloom.functions.values import quoted
from riskloom.operators.timeline import (
    MICROS_COL,
    PARTITION,
    RunningTotal,
    RowValue,
    add_running_totals,
)

LOOKBACK = 30 * DAY

# "right" is the window (t - width, t]; "both" is [t - width, t].
Closed = Literal["right", "both"]

_SINGLE_ROW_COL = "_alone"
_COUNT_VALUE = RowValue("_one", "1L")
_LARGE_VALUE_THRESHOLD = 1e9
# Large values are split into bands at these powers of two, lowest bit first. Each band's sums fit a decimal exactly.
_MAGNITUDE_BAND_UNITS = [2.0**exponent for exponent in range(-24, 1024, 90)]


@dataclass(frozen=True)
class HistoryFeature:
    """A feature defined as a SQL expression over running totals. Evaluates to `without_key` if any key is null."""

    formula: str
    totals: tuple[RunningTotal, ...]
    without_key: str = "0"


def add_history_features(
    df: DataFrame,
    features: Mapping[str, HistoryFeature],
    keys: Sequence[str] = ("user_id",),
    time_col: str = "event_time",
    ties: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add the named features to `df`, replacing columns with the same names. No rows are dropped or duplicated.

    `time_col` must not be null. The `ties` columns break timestamp ties and should uniquely identify each row.
    """
    totals = list(
        dict.fromkeys(
            total for feature in features.values() for total in feature.totals
        )
    )
    has_key = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    feature_cols = {
        name: expr(f"if({has_key}, {feature.formula}, {feature.without_key})")
        for name, feature in features.items()
    }
    # Rows with a null key need no history. Salt them into single-row groups so that they never cause skew.
    null_key_salt = expr(
        f"if({has_key}, 0, hash({', '.join(map(quoted, [time_col, *ties]))}))"
    )
    totals_df = add_running_totals(
        df.withColumns(
            {MICROS_COL: epoch_micros(time_col), _SINGLE_ROW_COL: null_key_salt}
        ),
        [*keys, _SINGLE_ROW_COL],
        ties,
        totals,
    )
    return totals_df.withColumns(feature_cols).drop(
        MICROS_COL, _SINGLE_ROW_COL, *map(str, totals)
    )


def cumulative_count(weight_col: str | None = None) -> HistoryFeature:
    """Define the 1-based row number over the key's full history; null if the key is null.

    If `weight_col` is given, each row counts as that many rows.
    """
    row_number = RunningTotal(
        _COUNT_VALUE
        if weight_col is None
        else RowValue("_row_weight", quoted(weight_col), reads=(weight_col,))
    )
    return HistoryFeature(str(row_number), (row_number,), without_key="NULL")


def prior_sum(value: str) -> HistoryFeature:
    """Define the sum of a column over all of the key's rows with strictly earlier timestamps."""
    prior_total = RunningTotal(
        RowValue(f"_{value}_itself", quoted(value), reads=(value,)), age=1
    )
    return HistoryFeature(str(prior_total), (prior_total,))


def window_count(width: timedelta) -> HistoryFeature:
    """Define the number of rows in (t - width, t].

    Rows with the same timestamp all get the same count: the mean of the counts they would get if
    processed sequentially, rounded down.
    """
    inclusive_count, prior_count, expired_count = totals = tuple(
        RunningTotal(_COUNT_VALUE, age) for age in (0, 1, to_micros(width))
    )
    return HistoryFeature(
        f"({prior_count} + {inclusive_count} + 1) DIV 2 - {expired_count}", totals
    )


def window_value_count(
    value: str, width: timedelta, closed: Closed = "right"
) -> HistoryFeature:
    """Define the number of finite values in the window. Timestamp ties count only up to the current row."""
    finite_flag = RowValue(
        f"_{value}_count",
        f"if(abs({quoted(value)}) < double('inf'), 1L, 0L)",
        reads=(value,),
    )
    return _window_total(finite_flag, width, closed)


def window_sum(
    value: str, width: timedelta, closed: Closed = "right", divisor: str = "1"
) -> HistoryFeature:
    """Define the sum of the values counted by `window_value_count`, divided by the SQL expression `divisor`.

    The sum is exact to twelve decimals. Integer and fractional parts are summed separately, both as integers,
    so summation order does not matter and expired values leave no rounding error. Values of a billion or more
    are split into bit bands, which are summed the same way.
    """
    double_value = f"double({quoted(value)})"
    remainder = f"({double_value} - rint({double_value}))"
    # Monetary amounts have few decimals. Rounding to those keeps a large amount's floating-point error out of its fraction.
    fraction = f"if(rint({double_value} * 1e6D) / 1e6D = {double_value}, rint({remainder} * 1e6D) * 1e6D, rint({remainder} * 1e12D))"
    is_below_threshold = f"abs({double_value}) < {_LARGE_VALUE_THRESHOLD}D"
    magnitude = f"if(abs({double_value}) < double('inf'), abs({double_value}), 0D)"

    def sum_component(
        component: str, sql: str, only_from: tuple[str, float] | None = None
    ) -> HistoryFeature:
        return _window_total(
            RowValue(f"_{value}_{component}", sql, reads=(value,), only_from=only_from),
            width,
            closed,
        )

    integer_sum = sum_component(
        "whole", f"if({is_below_threshold}, rint({double_value}), 0D)"
    )
    fraction_sum = sum_component(
        "fraction", f"if({is_below_threshold}, {fraction}, 0D)"
    )
    terms = [
        f"({integer_sum.formula} * 1e12D + {fraction_sum.formula}) / ({divisor} * 1e12D)"
    ]
    totals = integer_sum.totals + fraction_sum.totals
    band_remainders = [
        *(f"{double_value} % {unit}D" for unit in _MAGNITUDE_BAND_UNITS),
        double_value,
    ]
    for band, unit in enumerate(_MAGNITUDE_BAND_UNITS):
        band_bits = f"CAST(({band_remainders[band + 1]} - {band_remainders[band]}) / {unit}D AS decimal(28, 0))"
        band_sum = sum_component(
            f"band_{band}",
            f"if({magnitude} >= {_LARGE_VALUE_THRESHOLD}D, {band_bits}, NULL)",
            (magnitude, max(unit, _LARGE_VALUE_THRESHOLD)),
        )
        terms.append(
            f"if({band_sum.formula} = 0, 0D, double({band_sum.formula}) / {divisor} * {unit}D)"
        )
        totals += band_sum.totals
    return HistoryFeature(f"({' + '.join(reversed(terms))})", totals)


def window_mean(
    value: str, width: timedelta, closed: Closed = "right"
) -> HistoryFeature:
    """Define the mean of the values counted by `window_value_count`; 0 if there are none."""
    value_count = window_value_count(value, width, closed)
    mean = window_sum(
        value, width, closed, divisor=f"greatest({value_count.formula}, 1)"
    )
    return HistoryFeature(mean.formula, mean.totals + value_count.totals)


def window_distinct_count(
    value: str, width: timedelta, closed: Closed = "both"
) -> HistoryFeature:
    """Define the exact number of distinct non-null values in the window, including all timestamp ties.

    The occurrences of each value are grouped into sessions, separated by gaps longer than the window. A value
    is in the window from the start of a session until its end expires, so the distinct count equals the number
    of active sessions.
    """
    expiry = _expiry_micros(width, closed)
    names = (f"_{value}_starts_{expiry}", f"_{value}_ends_{expiry}")
    build_markers = partial(
        _build_session_markers, value=value, expiry=expiry, names=names
    )

    def session_boundary(name: str, offset_func: str) -> RowValue:
        adjacent_time = f"{offset_func}({MICROS_COL}) OVER (PARTITION BY {PARTITION}, {quoted(value)} ORDER BY {MICROS_COL})"
        is_not_boundary = f"{quoted(value)} IS NULL OR abs({MICROS_COL} - {adjacent_time}) <= {expiry}L"
        return RowValue(
            name, f"if({is_not_boundary}, 0L, 1L)", build_markers, reads=(value,)
        )

    sessions_started = RunningTotal(session_boundary(names[0], "lag"), 0)
    sessions_expired = RunningTotal(session_boundary(names[1], "lead"), expiry)
    return HistoryFeature(
        f"{sessions_started} - {sessions_expired}", (sessions_started, sessions_expired)
    )


def running_count(
    df: DataFrame, names: Sequence[str] = ("tx_count_1d", "tx_count_7d")
) -> DataFrame:
    """Add each payment's row number within its user's full history. The model reads this count under two names."""
    return add_history_features(df, dict.fromkeys(names, cumulative_count()))


def add_rolling_count(df: DataFrame, width: timedelta, name: str) -> DataFrame:
    """Add the number of the user's payments in the trailing window as column `name`."""
    return add_history_features(df, {name: window_count(width)})


def velocity_1h(df: DataFrame) -> DataFrame:
    """Add the number of the user's payments in the last hour."""
    return add_rolling_count(df, HOUR, "velocity_1h")


def velocity_24h(df: DataFrame) -> DataFrame:
    """Add the number of the user's payments in the last 24 hours."""
    return add_rolling_count(df, DAY, "velocity_24h")


def rolling_mean(
    df: DataFrame,
    value: str = "amount",
    width: timedelta = LOOKBACK,
    closed: Closed = "right",
    name: str = "avg_amount_30d",
) -> DataFrame:
    """Add the user's mean of `value` over the trailing window as column `name`."""
    return add_history_features(df, {name: window_mean(value, width, closed)})


def rolling_distinct(
    df: DataFrame,
    value: str = "device_id",
    width: timedelta = LOOKBACK,
    closed: Closed = "both",
    name: str = "unique_devices_30d",
) -> DataFrame:
    """Add the user's distinct count of `value` over the trailing window as column `name`."""
    return add_history_features(df, {name: window_distinct_count(value, width, closed)})


def _expiry_micros(width: timedelta, closed: Closed) -> int:
    """Return the minimum age, in microseconds, at which a row falls outside the window."""
    if closed not in ("right", "both"):
        raise ValueError(f"closed must be 'right' or 'both', not {closed!r}")
    return to_micros(width) + (closed == "both")


def _window_total(value: RowValue, width: timedelta, closed: Closed) -> HistoryFeature:
    current_total = RunningTotal(value)
    expired_total = RunningTotal(value, _expiry_micros(width, closed))
    return HistoryFeature(
        f"({current_total} - {expired_total})", (current_total, expired_total)
    )


def _build_session_markers(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    expiry: int,
    names: tuple[str, str],
) -> DataFrame:
    """Build start and end markers for every session of a value, without sorting its occurrences.

    Time is split into buckets as wide as the window, so a session can only break between the last occurrence
    in one bucket and the first in the next. Both come from a single aggregation with a map-side combine.
    """
    time_bucket = f"({MICROS_COL} - pmod({MICROS_COL}, {expiry}L)) DIV {expiry}L"
    bucket_boundaries = (
        rows.filter(f"{quoted(value)} IS NOT NULL")
        .withColumn("_ahead", expr("explode(array(0, 1))"))
        .groupBy(*keys, value, expr(f"{time_bucket} + _ahead"))
        .agg(
            expr(f"max({MICROS_COL}) FILTER (WHERE _ahead = 1) AS _last_before"),
            expr(f"min({MICROS_COL}) FILTER (WHERE _ahead = 0) AS _first_after"),
        )
    )
    session_gaps = bucket_boundaries.filter(
        f"coalesce(_first_after - _last_before > {expiry}L, true)"
    )
    marker_cols = expr("stack(2, _first_after, 1L, 0L, _last_before, 0L, 1L)").alias(
        MICROS_COL, *names
    )
    return session_gaps.select(*keys, marker_cols).filter(f"{MICROS_COL} IS NOT NULL")
