"""Time-ordered running totals per key, computed in the single shuffle that all per-user features share.

Spark recomputes a sliding window frame for every row, which is quadratic for an active user, but it
extends a frame with an unbounded start in constant time. Every trailing-window feature is therefore
written as a difference of running totals: the current total minus the total one window earlier.

A non-skewed key is a single window partition. A skewed key is split into time slices, and each slice receives
the contributions of other slices as carryover rows, so the same window expressions handle both cases.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from riskloom.functions.values import quoted
from riskloom.operators.reshape import stack
from riskloom.operators.slicing import SLICE_COL, SlicePlan, plan_slices
from riskloom.sources.workspace import row_count, stage

MICROS_COL = "_micros"
# Placeholder for the window partition columns in the SQL of a value that depends on other rows.
PARTITION = "<partition>"

# On carryover rows, a struct with their contribution to each total; null on input rows.
_CARRYOVER_COL = "_handed"
_SLICE_BOUND_COLS = ("_slice_start", "_slice_end")
_MIN_TIME_MICROS = -(1 << 62)

MarkerBuilder = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class RowValue:
    """A row's contribution to a running total, as an SQL expression.

    The expression may reference other rows through a window over `PARTITION`. A window cannot span the slices
    of a skewed key, so such a value also defines `marks`: a function that takes the rows of skewed keys and
    the key columns, and returns the same contributions as marker rows with the keys, `MICROS_COL` and `name`.

    `reads` lists the input columns that `sql` and `marks` need. `only_from` is an SQL expression and a threshold
    below which the value is 0; the sum is skipped if no row reaches the threshold.
    """

    name: str
    sql: str
    marks: MarkerBuilder | None = None
    reads: tuple[str, ...] = ()
    only_from: tuple[str, float] | None = None

    @property
    def on_row(self) -> str:
        """SQL for the value, assuming window-based values have already been computed as named columns."""
        return self.name if self.marks else self.sql


@dataclass(frozen=True)
class RunningTotal:
    """The sum of a value over a key's rows that are at least `age` microseconds old; 0 if there are none.

    An age of 0 includes every row with the current row's timestamp. With no age, the sum ends at the current
    row, and rows with equal timestamps follow tie-break order. `str()` returns the column name for use in SQL.
    """

    value: RowValue
    age: int | None = None

    def __str__(self) -> str:
        return (
            f"{self.value.name}_so_far"
            if self.age is None
            else f"{self.value.name}_aged_{self.age}"
        )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    totals: Sequence[RunningTotal],
) -> DataFrame:
    """Add one column per running total to `df`, which must have its timestamps in `MICROS_COL`."""
    num_rows, unused_totals = _count_rows_and_find_unused_totals(df, totals)
    totals_df = _add_used_totals(
        df,
        num_rows,
        keys,
        tiebreakers,
        [total for total in totals if total not in unused_totals],
    )
    return totals_df.selectExpr("*", *[f"0 AS {total}" for total in unused_totals])


def _count_rows_and_find_unused_totals(
    df: DataFrame, totals: Sequence[RunningTotal]
) -> tuple[int, list[RunningTotal]]:
    """Return the row count and the totals whose `only_from` threshold no row reaches, in one pass."""
    conditions = {
        total: total.value.only_from for total in totals if total.value.only_from
    }
    if not conditions:
        return row_count(df), []
    exprs = sorted({expr for expr, _ in conditions.values()})
    num_rows, *max_values = df.selectExpr(
        "count(*)", *[f"coalesce(max({expr}), 0)" for expr in exprs]
    ).first()
    max_by_expr = dict(zip(exprs, max_values))
    return num_rows, [
        total
        for total, (expr, threshold) in conditions.items()
        if max_by_expr[expr] < threshold
    ]


def _add_used_totals(
    df: DataFrame,
    num_rows: int,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    totals: Sequence[RunningTotal],
) -> DataFrame:
    # A burst of rows causes a burst of expirations one window later. Ages a microsecond apart share boundaries.
    ages = _distinct_ages(totals)
    window_sizes = [age for age in ages if age > 1 and age - 1 not in ages]
    slice_plan = plan_slices(
        df, keys, [MICROS_COL, *tiebreakers], shifts=window_sizes, rows=num_rows
    )
    if not slice_plan:
        return _sum_within_partitions(
            df, keys, tiebreakers, {total: total.value.on_row for total in totals}
        )

    sliced_df = slice_plan.assign(df, bounds=_SLICE_BOUND_COLS)
    # Build all carryover rows from one narrow staged table of the skewed rows to avoid rescanning the source.
    required_cols = dict.fromkeys(
        [*keys, *(name for total in totals for name in total.value.reads)]
    )
    skewed_df = stage(
        sliced_df.filter(slice_plan.is_busy()).select(
            *map(quoted, required_cols), SLICE_COL, MICROS_COL, *_SLICE_BOUND_COLS
        )
    )
    carryover_df = _build_carryover_rows(skewed_df, slice_plan, totals).select(
        *keys, SLICE_COL, MICROS_COL, struct(*map(str, totals)).alias(_CARRYOVER_COL)
    )
    contributions = {
        total: f"if({_CARRYOVER_COL} IS NULL, {_local_contribution_sql(total)}, {_CARRYOVER_COL}.{total})"
        for total in totals
    }
    totals_df = _sum_within_partitions(
        stack(sliced_df, carryover_df), [*keys, SLICE_COL], tiebreakers, contributions
    )
    return totals_df.filter(f"{_CARRYOVER_COL} IS NULL").drop(
        _CARRYOVER_COL, SLICE_COL, *_SLICE_BOUND_COLS
    )


def _sum_within_partitions(
    df: DataFrame,
    partition_cols: Sequence[str],
    tiebreakers: Sequence[str],
    contributions: Mapping[RunningTotal, str],
) -> DataFrame:
    """Compute each running total from its contributions within each window partition, using one shuffle."""
    partition_sql = ", ".join(map(quoted, partition_cols))
    time_window = f"PARTITION BY {partition_sql} ORDER BY {MICROS_COL}"
    row_window = ", ".join([time_window, *map(quoted, tiebreakers)])
    values = [total.value for total in contributions]
    window_exprs = {
        value.name: value.sql.replace(PARTITION, partition_sql)
        for value in values
        if value.marks
    }

    def running_total_sql(total: RunningTotal) -> str:
        window = f"{row_window} ROWS UNBOUNDED PRECEDING"
        if total.age is not None:
            window = f"{time_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {total.age}L PRECEDING"
        return f"coalesce(sum({contributions[total]}) OVER ({window}), 0) AS {total}"

    # Sorting by time and tiebreakers lets the ROWS and RANGE windows share one sort.
    return (
        df.repartition(*partition_cols)
        .selectExpr("*", *[f"{sql} AS {name}" for name, sql in window_exprs.items()])
        .sortWithinPartitions(*partition_cols, MICROS_COL, *tiebreakers)
        .selectExpr(
            "*",
            *[running_total_sql(total) for total in contributions if total.age is None],
        )
        .selectExpr(
            "*",
            *[
                running_total_sql(total)
                for total in contributions
                if total.age is not None
            ],
        )
        .drop(*window_exprs)
    )


def _distinct_ages(totals: Sequence[RunningTotal]) -> list[int]:
    return sorted({total.age for total in totals if total.age is not None})


def _reaches_age_in_slice_sql(age_sql: str) -> str:
    """Return a SQL predicate that is true if the row's timestamp plus the age is strictly inside its own slice."""
    start_col, end_col = _SLICE_BOUND_COLS
    return f"coalesce({MICROS_COL} + {age_sql} > {start_col}, true) AND coalesce({MICROS_COL} + {age_sql} < {end_col}, true)"


def _local_contribution_sql(total: RunningTotal) -> str:
    """Return SQL for a row's contribution within its own slice. Carryover rows cover all other contributions."""
    if total.value.marks is not None:
        return f"if({SLICE_COL} IS NULL, {total.value.on_row}, NULL)"
    if total.age is not None:
        return (
            f"if({_reaches_age_in_slice_sql(f'{total.age}L')}, {total.value.sql}, NULL)"
        )
    return total.value.sql


def _build_carryover_rows(
    skewed_df: DataFrame, slice_plan: SlicePlan, totals: Sequence[RunningTotal]
) -> DataFrame:
    """Build the carryover rows that let each slice be summed independently.

    A contribution that reaches its age in another slice is assigned to that slice, pre-aggregated to one row per
    timestamp however many rows share it. Each slice also starts with an offset row that sums all preceding slices.
    """
    keys = slice_plan.keys
    local_totals = [total for total in totals if total.value.marks is None]
    local_df = skewed_df.selectExpr(
        *map(quoted, keys),
        SLICE_COL,
        *[f"{_local_contribution_sql(total)} AS {total}" for total in local_totals],
    )
    if not _distinct_ages(totals):
        return _build_slice_offsets(local_df, keys, totals)

    reassigned_df = slice_plan.assign(
        _build_cross_slice_contributions(skewed_df, keys, totals),
        first_at=f"{MICROS_COL} + _age",
    )
    sum_aggs = [
        F.expr(f"sum(if(_age = {total.age}L, {total.value.name}, NULL)) AS {total}")
        for total in totals
        if total.age is not None
    ]
    cross_slice_df = reassigned_df.groupBy(*keys, SLICE_COL, MICROS_COL).agg(*sum_aggs)
    # Keep the same column order in both uses of `cross_slice_df` so that Spark reuses its shuffle exchange.
    return stack(
        cross_slice_df,
        _build_slice_offsets(stack(cross_slice_df, local_df), keys, totals),
    )


def _build_cross_slice_contributions(
    skewed_df: DataFrame, keys: Sequence[str], totals: Sequence[RunningTotal]
) -> DataFrame:
    """Return one row of contributions per input or marker row and per `_age` that it may reach in another slice."""
    contribution_dfs = []
    for marker_builder in dict.fromkeys(
        total.value.marks for total in totals if total.age is not None
    ):
        aged_totals = [
            total
            for total in totals
            if total.value.marks is marker_builder and total.age is not None
        ]
        exploded_ages = F.expr(
            f"explode(array({', '.join(f'{age}L' for age in _distinct_ages(aged_totals))}))"
        )
        if marker_builder is None:
            value_exprs = dict.fromkeys(
                f"{total.value.sql} AS {total.value.name}" for total in aged_totals
            )
            cross_slice_df = skewed_df.withColumn("_age", exploded_ages).filter(
                f"NOT ({_reaches_age_in_slice_sql('_age')})"
            )
            contribution_dfs.append(
                cross_slice_df.selectExpr(
                    *map(quoted, keys), MICROS_COL, "_age", *value_exprs
                )
            )
        else:
            has_contribution = " OR ".join(
                f"_age = {total.age}L AND {total.value.name} != 0"
                for total in aged_totals
            )
            contribution_dfs.append(
                marker_builder(skewed_df, keys)
                .withColumn("_age", exploded_ages)
                .filter(has_contribution)
            )
    return stack(*contribution_dfs)


def _build_slice_offsets(
    contributions_df: DataFrame, keys: Sequence[str], totals: Sequence[RunningTotal]
) -> DataFrame:
    """Return one offset row per slice, timestamped to sort first, with the sums of the key's preceding slices."""
    total_cols = list(map(str, totals))
    preceding_window = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {SLICE_COL}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    slice_totals_df = contributions_df.groupBy(*keys, SLICE_COL).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in total_cols]
    )
    offset_exprs = [
        f"sum({name}) OVER ({preceding_window}) AS {name}" for name in total_cols
    ]
    return slice_totals_df.selectExpr(
        *map(quoted, keys),
        SLICE_COL,
        f"{_MIN_TIME_MICROS}L AS {MICROS_COL}",
        *offset_exprs,
    )
