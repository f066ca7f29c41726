"""Statistics for distribution charts: ranges, exact quartiles, box plots and histograms.

Null and non-finite values are skipped. Spark's exact `percentile` keeps a whole group in one task's
memory, so quartiles are computed from cumulative value counts instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    log10,
    stddev_samp,
    when,
)

from riskloom.functions.values import is_labelled
from riskloom.operators.ordering import add_cumulative_sums
from riskloom.operators.reshape import unpivot_numeric, pad_groups, stack
from riskloom.sources.workspace import pin

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_WHISKER_IQR_FACTOR = 1.5
_FENCE_TOLERANCE = 1e-9


def feature_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its minimum, maximum and mean."""
    return (
        pad_groups(unpivot_numeric(df, columns), "column_name", columns)
        .groupBy("column_name")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, exact quartiles and max."""
    by = ["column_name"]
    values = unpivot_numeric(df, columns)
    stats = (
        pad_groups(values, "column_name", columns)
        .groupBy(*by)
        .agg(
            count("value").alias("value_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_dev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    summary = stats.join(_compute_quartiles(_value_counts(values, by), by), by, "left")
    return summary.selectExpr("* EXCEPT (max_value)", "max_value")


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each column, separately for fraud and non-fraud rows.

    Whiskers end at the furthest values within 1.5 interquartile ranges of the box; the rest are outliers.
    """
    by = ["column_name", "is_fraud"]
    counts = _value_counts(
        unpivot_numeric(df.filter(is_labelled()), columns, ["is_fraud"]), by
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = (q3 - q1) * _WHISKER_IQR_FACTOR
    is_inlier = value.between(
        q1 - fence_offset - _FENCE_TOLERANCE, q3 + fence_offset + _FENCE_TOLERANCE
    )
    # Safe to broadcast: there are at most two rows of quartiles per column.
    with_quartiles = counts.join(broadcast(_compute_quartiles(counts, by)), by)
    return with_quartiles.groupBy(*by).agg(
        F.sum("rows").alias("value_count"),
        *[F.max(name).alias(name) for name in _QUARTILES],
        F.min(least(when(is_inlier, value), q1)).alias("whisker_low"),
        F.max(greatest(when(is_inlier, value), q3)).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(col("rows"))).alias("outliers"),
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram for each column, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. A constant column gets a range of
    width 1 centered on its value. `df` is scanned twice.
    """
    values = unpivot_numeric(df, columns, name="feature")
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = pin(
        values.groupBy("feature").agg(
            expr(f"min(value) - {margin} AS low"),
            expr(f"max(value) + {margin} AS high"),
        )
    )
    # Safe to broadcast: there is one range per column.
    binned = values.join(broadcast(ranges), "feature").withColumn(
        "bin_no",
        expr(f"int(least(floor({bins} * (value - low) / (high - low)), {bins - 1}))"),
    )
    all_bins = ranges.withColumn("bin_no", expr(f"explode(sequence(0, {bins - 1}))"))
    return (
        stack(binned, all_bins)
        .groupBy("feature", "bin_no")
        .agg(
            expr(f"max(low + (high - low) * bin_no / {bins}) AS lower_edge"),
            expr(f"max(low + (high - low) * (bin_no + 1) / {bins}) AS upper_edge"),
            count("value").alias("row_count"),
        )
    )


def log_histogram(df: DataFrame, value: str = "amount", bins: int = 50) -> DataFrame:
    """Compute a log-scale histogram of the positive values, with bin edges in the original unit."""
    binned = histogram(df.select(log10(value).alias(value)), [value], bins)
    return binned.selectExpr(
        "bin_no",
        "pow(10, lower_edge) AS lower_edge",
        "pow(10, upper_edge) AS upper_edge",
        "row_count",
    )


def _value_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return pin(values.groupBy(*by, "value").agg(count("*").alias("rows")))


def _compute_quartiles(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    cumulative_counts = add_cumulative_sums(counts, ["value"], ["rows"], by)
    return cumulative_counts.groupBy(*by).agg(
        *[_quantile(q).alias(name) for name, q in _QUARTILES.items()]
    )


def _quantile(q: float) -> Column:
    """Return an aggregate for the value at sorted position (n - 1) * q, using linear interpolation."""
    position = f"((rows_in_all - 1) * {q}D)"
    lower, upper = (
        f"min(if(rows_so_far > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")
