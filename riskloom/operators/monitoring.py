"""Model monitoring: ranking metrics by segment, date and fraud type, and drift detection."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    least,
    lit,
    trunc,
    try_divide,
    weekday,
)

from riskloom.functions.aggregates import amount_sum, label_aggregates, total
from riskloom.functions.rules import POINT_COLUMNS
from riskloom.functions.times import date_of, timestamp_lit
from riskloom.functions.values import is_finite, is_labelled
from riskloom.operators.alerts import is_alert
from riskloom.operators.features import select_model_features
from riskloom.operators.metrics import (
    add_precision_recall,
    curve_confusion_counts,
    curve_totals,
    score_to_threshold_pct,
    pr_area,
    compute_ranking_metrics,
    roc_area,
    build_score_curve,
)
from riskloom.operators.ordering import add_cumulative_sums, select_top_fraction
from riskloom.operators.reshape import unpivot_numeric, pad_groups
from riskloom.schema import ALERT_THRESHOLD, NUMERIC_INPUTS, RULE_SCORE, TEXT_INPUTS
from riskloom.sources.workspace import pin

_DRIFT_BINS = 10


def segment_metrics(
    scored_df: DataFrame,
    dimensions: Sequence[str] = TEXT_INPUTS,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute alert precision, recall and ROC AUC for each value of each dimension. Null is its own segment."""
    group_cols = ["dimension", "segment"]
    segments_df = scored_df.unpivot(
        ["model_score", "is_fraud"], list(dimensions), *group_cols
    )
    metrics_df = (
        build_score_curve(segments_df, group_cols)
        .groupBy(*group_cols)
        .agg(*curve_totals(), *curve_confusion_counts(threshold), roc_area())
    )
    return add_precision_recall(metrics_df).selectExpr(
        *group_cols,
        "row_count",
        "frauds",
        "tp + fp AS alerts",
        "alert_precision",
        "alert_recall",
        "roc_auc",
    )


def daily_metrics(
    scored_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute ranking metrics independently for each `scored_at` date."""
    metrics_df = compute_ranking_metrics(
        scored_df.withColumn("score_date", date_of("scored_at")),
        ["score_date"],
        threshold,
    )
    metric_cols = ("roc_auc", "pr_auc", "precision_at_1pct", "top_k_threshold")
    return metrics_df.selectExpr(
        "score_date", "row_count", "frauds", "tp + fp AS alerts", *metric_cols
    )


def review_queue(
    scored_df: DataFrame, payments_df: DataFrame, fraction: float = 0.01
) -> DataFrame:
    """Return each day's top-scoring fraction, left-joined to payment details. Unmatched scores keep their rank."""
    dated_df = scored_df.select(
        date_of("scored_at").alias("score_date"), "seq", "model_score"
    )
    detail_cols = ("transaction_id", "user_id", "amount", "merchant_category")
    queue_df = select_top_fraction(dated_df, fraction, ["score_date"]).join(
        payments_df.select("seq", *detail_cols), "seq", "left"
    )
    return queue_df.selectExpr(
        "score_date", "place AS queue_rank", "seq", "model_score", *detail_cols
    )


def compare_scorers(
    scored_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compare `model_score`, the champion, with `challenger_score` on the rows that both have scored.

    `sole_alerts` counts the alerts raised by only that scorer, and `sole_caught` the frauds among them.
    """
    scores_df = scored_df.filter(is_finite("challenger_score")).selectExpr(
        "is_fraud",
        "stack(2, 'champion', model_score, challenger_score, 'challenger', challenger_score, model_score)"
        " AS (scorer, model_score, rival_score)",
    )
    rival_below_threshold = col("rival_score") < threshold
    exclusive_aggs = [
        count_if(rival_below_threshold).alias("rows_alone"),
        total("is_fraud", rival_below_threshold).alias("frauds_alone"),
    ]
    curve_df = pad_groups(
        build_score_curve(scores_df, ["scorer"], exclusive_aggs),
        "scorer",
        ["champion", "challenger"],
    )
    is_flagged = is_alert(threshold)
    num_rows = expr("frauds + others")
    return curve_df.groupBy("scorer").agg(
        total(num_rows).alias("row_count"),
        total(num_rows, is_flagged).alias("alerts"),
        total("frauds", is_flagged).alias("caught"),
        total("rows_alone", is_flagged).alias("sole_alerts"),
        total("frauds_alone", is_flagged).alias("sole_caught"),
        roc_area(),
        pr_area(),
    )


def compare_label_sets(
    scored_df: DataFrame, label_cols: Sequence[str], threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Evaluate the same scores against each label column, returning one row per `label_set`."""
    labelled_df = scored_df.unpivot(
        ["model_score"], list(label_cols), "label_set", "is_fraud"
    )
    curve_df = pad_groups(
        build_score_curve(labelled_df, ["label_set"]), "label_set", label_cols
    )
    metrics_df = add_precision_recall(
        curve_df.groupBy("label_set").agg(
            *curve_confusion_counts(threshold), roc_area()
        )
    )
    return metrics_df.selectExpr("* EXCEPT (roc_auc)", "roc_auc")


def fraud_type_recall(
    payments_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute counts, recall, and caught and missed amounts per fraud type. `model_score` may be null."""
    is_caught = coalesce(is_alert(threshold), lit(False))
    return (
        payments_df.filter("is_fraud = 1")
        .groupBy("fraud_type")
        .agg(
            count("*").alias("frauds"),
            count("model_score").alias("scored"),
            count_if(is_caught).alias("caught"),
            try_divide(count_if(is_caught), count("model_score")).alias("alert_recall"),
            amount_sum(is_caught).alias("caught_amount"),
            amount_sum(~is_caught).alias("missed_amount"),
        )
    )


def weekly_drift(scored_df: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Compute the weekly alert rate and population stability index (PSI), with the first month as baseline.

    Scores are grouped into ten equal-width bins. Additive smoothing of 0.5 per bin keeps the PSI finite when
    a bin is empty. Labels are not required.
    """
    bin_cols = [f"bin_{index}" for index in range(_DRIFT_BINS)]
    score_date = date_of("scored_at")
    binned_df = scored_df.select(
        date_sub(score_date, weekday(score_date)).alias("week_start"),
        trunc(score_date, "month").alias("month"),
        least(
            (score_to_threshold_pct() * _DRIFT_BINS / 100).cast("int"),
            lit(_DRIFT_BINS - 1),
        ).alias("bin"),
        is_alert(threshold).alias("flagged"),
    )
    counts_df = binned_df.groupBy("week_start", "month").agg(
        expr("count(*) AS rows"),
        expr("count_if(flagged) AS alerts"),
        *[
            expr(f"count_if(bin = {index}) AS {name}")
            for index, name in enumerate(bin_cols)
        ],
    )
    # There are at most two rows per calendar week, so these unpartitioned windows stay small.
    with_baseline_df = counts_df.selectExpr(
        "*", "month = min(month) OVER () AS is_baseline"
    ).selectExpr(
        "*",
        *[
            f"sum(if(is_baseline, {name}, 0)) OVER () AS baseline_{name}"
            for name in ("rows", *bin_cols)
        ],
    )

    def psi_term_sql(bin_col: str) -> str:
        actual = f"((sum({bin_col}) + 0.5D) / (sum(rows) + {_DRIFT_BINS} / 2))"
        expected = f"((max(baseline_{bin_col}) + 0.5D) / (max(baseline_rows) + {_DRIFT_BINS} / 2))"
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    return with_baseline_df.groupBy("week_start").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(alerts) / sum(rows) AS alert_rate"),
        expr(" + ".join(map(psi_term_sql, bin_cols))).alias("psi"),
    )


def compute_feature_drift(features_df: DataFrame, split_time: datetime) -> DataFrame:
    """Compare each numeric feature's distribution before `split_time` with its distribution from then on.

    `ks_distance` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between the
    empirical CDFs of the two periods. It requires neither labels nor binning.
    """
    with_period_df = features_df.withColumn(
        "is_recent", col("event_time") >= timestamp_lit(split_time)
    )
    values_df = unpivot_numeric(
        select_model_features(with_period_df, keep=["is_recent"]),
        NUMERIC_INPUTS,
        ["is_recent"],
        "feature",
    )
    counts_df = values_df.groupBy("feature", "value").agg(
        expr("count_if(NOT is_recent) AS earlier"),
        expr("count_if(is_recent) AS recent"),
    )
    cumulative_df = add_cumulative_sums(
        pin(counts_df), ["value"], ["earlier", "recent"], by=["feature"]
    )
    cdf_diff_sql = "try_divide(earlier_so_far, earlier_in_all) - try_divide(recent_so_far, recent_in_all)"
    return (
        pad_groups(cumulative_df, "feature", NUMERIC_INPUTS)
        .groupBy("feature")
        .agg(
            expr("try_divide(sum(value * earlier), sum(earlier)) AS earlier_mean"),
            expr("try_divide(sum(value * recent), sum(recent)) AS recent_mean"),
            expr(f"max(abs({cdf_diff_sql})) AS ks_distance"),
        )
    )


def rule_performance(
    scored_df: DataFrame, rule_cols: Sequence[str] = (*POINT_COLUMNS, RULE_SCORE)
) -> DataFrame:
    """Compute the fraud rate per rule and point level, and precision and recall with that level as the threshold."""
    points_df = scored_df.unpivot(["is_fraud"], list(rule_cols), "rule_name", "points")
    levels_df = points_df.groupBy("rule_name", "points").agg(
        count("*").alias("row_count"), *label_aggregates()
    )
    cumulative_window = Window.partitionBy("rule_name").orderBy(desc("points"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("frauds").over(cumulative_window)
    return levels_df.withColumns(
        {
            "alert_precision": try_divide(
                true_positives, F.sum("labelled").over(cumulative_window)
            ),
            "alert_recall": try_divide(
                true_positives, F.sum("frauds").over(full_window)
            ),
        }
    )


def compute_feature_separation(features_df: DataFrame) -> DataFrame:
    """Compute the per-class means and univariate ROC AUC of each numeric feature."""
    labelled_df = select_model_features(
        features_df.filter(is_labelled()), keep=["is_fraud"]
    )
    values_df = unpivot_numeric(labelled_df, NUMERIC_INPUTS, ["is_fraud"], "feature")
    curve_df = build_score_curve(
        values_df.withColumnRenamed("value", "model_score"), ["feature"]
    )
    return (
        pad_groups(curve_df, "feature", NUMERIC_INPUTS)
        .groupBy("feature")
        .agg(
            expr("try_divide(sum(model_score * frauds), sum(frauds)) AS fraud_mean"),
            expr("try_divide(sum(model_score * others), sum(others)) AS other_mean"),
            roc_area(),
        )
    )
