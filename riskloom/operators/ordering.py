"""Ranking and cumulative sums over groups of any size, up to a whole table.

A plain window processes each group in a single task. Here a skewed group is split into ordered slices that
are summed in parallel, and each slice is then offset by the totals of the preceding slices.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    row_number,
)
from pyspark.sql.types import AtomicType

from riskloom.functions.values import quoted
from riskloom.operators.slicing import SLICE_COL, SlicePlan, plan_slices
from riskloom.sources.workspace import pin

_ROWS = "_rows"
_DESCENDING = "_descending"


def add_cumulative_sums(
    df: DataFrame,
    order: Sequence[str],
    value_cols: Sequence[str] = (),
    by: Sequence[str] = (),
    limit: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add row numbers and cumulative sums of `value_cols` within each `by` group, sorted ascending by `order`.

    Adds `place` (the 1-based row number) and `group_rows` (the group size). Each value column also gets
    `<value>_so_far` (the inclusive cumulative sum) and `<value>_in_all` (the group total). `order` should be
    unique within a group. `limit` maps the group size to the number of leading rows to keep; slices beyond
    the limit are pruned before the shuffle. Without `by`, the result is globally sorted across partitions.

    `df` is read several times, so `pin` it unless it is a plain scan.
    """
    slice_plan = plan_slices(df, by, order)
    input_df = df.withColumn(_ROWS, lit(1))
    output_cols = {
        _ROWS: ("place", "group_rows"),
        **{name: (f"{name}_so_far", f"{name}_in_all") for name in value_cols},
    }
    if slice_plan:
        input_df = _join_slice_offsets(
            slice_plan.assign(input_df), slice_plan, list(output_cols)
        )
        if limit is not None:
            within_limit = col(f"{_ROWS}_before") < limit(col(f"{_ROWS}_overall"))
            input_df = input_df.filter(coalesce(within_limit, lit(True)))
        if not by:
            input_df = input_df.repartitionById(slice_plan.most_per_group, SLICE_COL)

    window = Window.partitionBy(*by, *([SLICE_COL] if slice_plan else [])).orderBy(
        *order
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {}
    for name, (cumulative_col, total_col) in output_cols.items():
        sum_expr = F.sum(name)
        new_cols[cumulative_col], new_cols[total_col] = sum_expr.over(
            cumulative_window
        ), sum_expr.over(full_window)
        if slice_plan:
            new_cols[cumulative_col] += coalesce(f"{name}_before", lit(0))
            new_cols[total_col] = coalesce(f"{name}_overall", new_cols[total_col])
    temp_cols = [
        f"{name}_{suffix}" for name in output_cols for suffix in ("before", "overall")
    ]
    result_df = input_df.withColumns(new_cols).drop(SLICE_COL, _ROWS, *temp_cols)
    return (
        result_df
        if limit is None
        else result_df.filter(col("place") <= limit(col("group_rows")))
    )


def rank_by_score(
    df: DataFrame,
    value_cols: Sequence[str] = (),
    by: Sequence[str] = (),
    limit: Callable[[Column], Column] | None = None,
    score: str = "model_score",
    ties: Sequence[str] = ("seq",),
) -> DataFrame:
    """Apply `add_cumulative_sums` in descending score order, breaking ties by `ties`. Reads `df` once."""
    pinned_df = pin(df.withColumn(_DESCENDING, -col(score)))
    return add_cumulative_sums(
        pinned_df, [_DESCENDING, *ties], value_cols, by, limit
    ).drop(_DESCENDING)


def fraction_to_row_count(num_rows: Column, fraction: float) -> Column:
    """Return `num_rows * fraction` rounded down, using exact arithmetic, with a minimum of 1."""
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    return greatest(
        call_function("div", num_rows * ratio.numerator, lit(ratio.denominator)), lit(1)
    )


def select_top_fraction(
    scored_df: DataFrame, fraction: float = 0.01, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top-scoring fraction of each group, ranked in `place`. Ties at the cutoff add no extra rows."""
    return rank_by_score(
        scored_df,
        by=by,
        limit=lambda num_rows: fraction_to_row_count(num_rows, fraction),
    ).drop("group_rows")


def top_rows(df: DataFrame, n: int, score: str, rank_col: str) -> DataFrame:
    """Return the top `n` rows by `score`, with `rank_col` first and ties broken by lower `seq`. For small `n` only."""
    order = (desc(score), "seq")
    return (
        df.orderBy(*order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def sort_by_time(df: DataFrame) -> DataFrame:
    """Sort payments by event time, nulls last, breaking ties by arrival order.

    Rows without a `seq` are ordered by a content hash, so a heavily repeated timestamp still spreads across tasks.
    """
    arrival_cols = ["seq"] if "seq" in df.columns else []
    hash_cols_sql = ", ".join(
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    return df.orderBy(
        asc_nulls_last("event_time"), *arrival_cols, expr(f"xxhash64({hash_cols_sql})")
    )


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the first `n` rows, sorted by `order`."""
    return df.orderBy(*order).limit(n)


def _join_slice_offsets(
    df: DataFrame, slice_plan: SlicePlan, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<value>_before` (the sum of preceding slices) and `<value>_overall` (the group total) to skewed groups."""
    slice_keys = [*slice_plan.keys, SLICE_COL]
    group_window = Window.partitionBy(*slice_plan.keys).orderBy(SLICE_COL)
    windows = {
        "before": group_window.rowsBetween(Window.unboundedPreceding, -1),
        "overall": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    slice_totals_df = (
        df.filter(slice_plan.is_busy())
        .groupBy(*slice_keys)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )
    offsets_df = slice_totals_df.select(
        *[col(key).alias(f"_of_{key}") for key in slice_keys],
        *[
            F.sum(name).over(window).alias(f"{name}_{suffix}")
            for name in value_cols
            for suffix, window in windows.items()
        ],
    )
    join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in slice_keys]
    # Safe to broadcast: there is one row per slice, and `plan_slices` bounds the number of slices.
    return df.join(broadcast(offsets_df), join_condition, "left").drop(
        *[f"_of_{key}" for key in slice_keys]
    )
