"""Approximate metrics from fixed-size mergeable sketches, for checks that run too often to afford a full sort."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_date,
)

from riskloom.functions.times import date_of
from riskloom.functions.values import is_labelled, number_array
from riskloom.operators.metrics import curve_totals, pr_area, roc_area, count_by_score
from riskloom.operators.reshape import unpivot_numeric, pad_groups
from riskloom.sources.workspace import pin

# 2^14 registers give distinct counts a standard error of 0.8%. Small sets use little memory and are nearly exact.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 20_000


def approx_quantiles(value: str, probabilities: Sequence[float]) -> Column:
    """Return an aggregate for an array of approximate quantiles, each an observed value. Null on empty input."""
    return percentile_approx(value, number_array(probabilities), _QUANTILE_ACCURACY)


def distinct_entities_by_period(payments_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users and devices per day, per month and overall ('all'), in one pass."""
    daily_df = payments_df.groupBy(
        date_of("event_time").cast("string").alias("day")
    ).agg(
        count("*").alias("rows"),
        _hll_sketch("user_id").alias("users"),
        _hll_sketch("device_id").alias("devices"),
    )
    periods_df = daily_df.withColumn(
        "period",
        expr("explode(array_compact(array(day, left(day, length(day) - 3), 'all')))"),
    )
    return (
        pad_groups(periods_df, "period", ["all"])
        .groupBy("period")
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("users", True)).alias("unique_users"),
            hll_sketch_estimate(hll_union_agg("devices", True)).alias("unique_devices"),
        )
    )


def rolling_devices_by_day(payments_df: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct devices per user and active day, over that day and the preceding `days - 1` days."""
    daily_df = (
        payments_df.dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", date_of("event_time").alias("event_date"))
        .agg(_hll_sketch("device_id").alias("devices"))
    )
    # A user has at most one row per calendar day here.
    trailing_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("devices").over(trailing_window))
    return daily_df.select(
        "user_id", "event_date", estimate.alias(f"unique_devices_{days}d")
    )


def quantiles_by_label(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of each column's finite values, separately for fraud and non-fraud."""
    values_df = unpivot_numeric(df.filter(is_labelled()), columns, ["is_fraud"])
    quantiles_df = values_df.groupBy("column_name", "is_fraud").agg(
        count("*").alias("value_count"),
        approx_quantiles("value", [pct / 100 for pct in percentiles]).alias(
            "estimates"
        ),
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return quantiles_df.select("*", exploded_estimates).select(
        "column_name", "is_fraud", "pct", "value_count", "estimate"
    )


def estimate_top_threshold(scored_df: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Return a single row with an observed score that flags about the top `fraction`, and its exact alert count."""
    scores_df = pin(scored_df.select("model_score"))
    estimate = scores_df.agg(
        percentile_approx("model_score", 1 - fraction, _QUANTILE_ACCURACY)
    ).first()[0]
    threshold = lit(estimate).cast("double")
    return scores_df.agg(
        count("*").alias("row_count"),
        threshold.alias("threshold"),
        count_if(col("model_score") >= threshold).alias("alerts"),
    )


def compute_binned_auc_metrics(
    scored_df: DataFrame, num_quantiles: int = 500
) -> DataFrame:
    """Approximate ROC AUC and PR AUC using a fixed number of score bins instead of a full sort.

    Bin edges are quantiles of the fraud scores, and each quantile value gets its own bin. A bin that mixes
    different scores therefore holds about 1 / `num_quantiles` of the frauds, which bounds the error of both
    metrics for any score distribution.
    """
    labelled_df = pin(
        scored_df.filter(is_labelled()).selectExpr(
            "model_score + 0D AS raw_score", "is_fraud"
        )
    )
    quantiles = approx_quantiles(
        "raw_score", [index / num_quantiles for index in range(num_quantiles + 1)]
    )
    edges = labelled_df.filter("is_fraud = 1").agg(quantiles).first()[0] or []
    splits = {
        -math.inf,
        0.0,
        math.inf,
        *edges,
        *(math.nextafter(edge, math.inf) for edge in edges),
    }
    binned_df = Bucketizer(
        splits=sorted(splits), inputCol="raw_score", outputCol="model_score"
    ).transform(labelled_df)
    descending_window = Window.orderBy(desc("model_score"))
    cumulative_cols = {
        f"{name}_so_far": F.sum(name).over(descending_window)
        for name in ("frauds", "others")
    }
    return (
        count_by_score(binned_df)
        .withColumns(cumulative_cols)
        .agg(*curve_totals(), roc_area(), pr_area())
    )


def find_heavy_hitters(payments_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find users and devices whose fraction of the non-null IDs exceeds `min_support`, with estimated row counts.

    The estimation error is below a quarter of `min_support`, so there are no false negatives, and no ID
    with a frequency below half of `min_support` is returned.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(12 / min_support)
    ids_df = payments_df.selectExpr(
        "stack(2, 'user', user_id, 'device', device_id) AS (entity, id)"
    ).filter("id IS NOT NULL")
    most_frequent = expr(f"approx_top_k(id, {top_k}, {max_items_tracked})")
    top_k_df = ids_df.groupBy("entity").agg(
        count("*").alias("rows"), most_frequent.alias("top")
    )
    candidates_df = top_k_df.selectExpr(
        "entity", "rows", "inline(top) AS (entity_id, estimated_rows)"
    )
    return candidates_df.filter(
        col("estimated_rows") >= col("rows") * (0.75 * min_support)
    ).drop("rows")


def _hll_sketch(col_name: str) -> Column:
    return hll_sketch_agg(col_name, _HLL_LG_CONFIG_K)
