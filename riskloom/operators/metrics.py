"""Exact ranking and classification metrics for fraud scores.

Input rows must have a finite `model_score` and an `is_fraud` label. Unlabelled rows are skipped unless
noted otherwise. Undefined metrics, such as AUC with only one class, are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    rint,
    struct,
    to_json,
    when,
)

from riskloom.functions.aggregates import confusion_counts, fraud_count, total
from riskloom.functions.values import finite_or_default, is_labelled
from riskloom.operators.alerts import is_alert
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import (
    rank_by_score,
    add_cumulative_sums,
    fraction_to_row_count,
)
from riskloom.operators.reshape import pad_groups, stack
from riskloom.operators.slicing import JSON_OPTIONS
from riskloom.schema import ALERT_THRESHOLD
from riskloom.sources.workspace import pin, row_count

# Top-k metrics, derived from the cumulative sums on the row at rank k.
_AT_K_METRICS = (
    "place AS k",
    "is_fraud_so_far AS frauds",
    "is_fraud_so_far / place AS precision_at_k",
    "try_divide(is_fraud_so_far, is_fraud_in_all) AS recall_at_k",
    "model_score AS top_k_threshold",
)


def count_by_score(
    scored: DataFrame, by: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    """Count `frauds` and non-frauds (`others`) per group and distinct score, with any extra aggregates in `more`."""
    non_fraud_count = count_if(col("is_fraud") == 0)
    labelled = scored.filter(is_labelled())
    return labelled.groupBy(*by, "model_score").agg(
        fraud_count().alias("frauds"), non_fraud_count.alias("others"), *more
    )


def build_score_curve(
    scored: DataFrame, by: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    """Return `count_by_score` with cumulative sums in descending score order, the input for curves and AUC metrics."""
    return rank_by_score(
        count_by_score(scored, by, more), ["frauds", "others"], by, ties=()
    )


def curve_totals() -> list[Column]:
    """Return the `row_count` and `frauds` aggregates for a score curve."""
    return [
        total(expr("frauds + others")).alias("row_count"),
        total("frauds").alias("frauds"),
    ]


def curve_confusion_counts(threshold: float = ALERT_THRESHOLD) -> list[Column]:
    """Return the `tn`, `fp`, `fn` and `tp` aggregates for a score curve at the threshold."""
    flagged = is_alert(threshold)
    return [
        total("others", ~flagged).alias("tn"),
        total("others", flagged).alias("fp"),
        total("frauds", ~flagged).alias("fn"),
        total("frauds", flagged).alias("tp"),
    ]


def roc_area() -> Column:
    """Return a score curve's ROC AUC aggregate: the fraction of concordant fraud/non-fraud pairs, ties counting half."""
    concordant_pairs = "sum(others * (frauds_so_far - frauds / 2))"
    return expr(
        f"try_divide({concordant_pairs}, double(sum(frauds)) * sum(others)) AS roc_auc"
    )


def pr_area() -> Column:
    """Return a score curve's PR AUC aggregate, using the trapezoidal rule and starting at precision 1."""
    precision = "frauds_so_far / (frauds_so_far + others_so_far)"
    previous_precision = "coalesce(try_divide(frauds_so_far - frauds, frauds_so_far + others_so_far - frauds - others), 1)"
    area = f"try_divide(sum(frauds * ({precision} + {previous_precision}) / 2), sum(frauds))"
    return expr(f"if(sum(others) > 0, {area}, NULL) AS pr_auc")


def add_precision_recall(counts: DataFrame) -> DataFrame:
    """Add `alert_precision` and `alert_recall` to confusion counts."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS alert_precision",
        "try_divide(tp, tp + fn) AS alert_recall",
    )


def compute_auc_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with `row_count`, `frauds`, `roc_auc` and `pr_auc`."""
    return (
        build_score_curve(scored, by)
        .groupBy(*by)
        .agg(*curve_totals(), roc_area(), pr_area())
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the area under the ROC curve."""
    return build_score_curve(scored).agg(roc_area())


def pr_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the area under the precision-recall curve. This differs from average precision."""
    return build_score_curve(scored).agg(pr_area())


def pr_curve(scored: DataFrame) -> DataFrame:
    """Return the precision-recall and ROC curves: a starting point, then one point per distinct score, highest first."""
    points = build_score_curve(scored).selectExpr(
        "place AS point_no",
        "model_score AS threshold",
        "frauds_so_far AS tp",
        "others_so_far AS fp",
        "frauds_so_far / (frauds_so_far + others_so_far) AS alert_precision",
        "try_divide(frauds_so_far, frauds_in_all) AS alert_recall",
        "try_divide(others_so_far, others_in_all) AS false_positive_rate",
    )
    start_point = scored.sparkSession.sql(
        "SELECT 0L AS point_no, 0L AS tp, 0L AS fp,"
        " 1D AS alert_precision, 0D AS alert_recall, 0D AS false_positive_rate"
    )
    return stack(points, start_point)


def confusion_matrix(
    scored: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row with `alerts` (including unlabelled rows), confusion counts, precision and recall."""
    flagged = is_alert(threshold)
    return add_precision_recall(
        scored.agg(count_if(flagged).alias("alerts"), *confusion_counts(flagged))
    )


def precision_at_threshold(
    scored: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row with the fraction of alerts that are fraud."""
    return confusion_matrix(scored, threshold).select("alert_precision")


def recall_at_threshold(
    scored: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row with the fraction of fraud that raises an alert."""
    return confusion_matrix(scored, threshold).select("alert_recall")


def score_to_threshold_pct() -> Column:
    """Return the highest integer percentage threshold (0 to 100) that the score meets, or -1 for a negative score.

    `floor(score * 100)` would be incorrect: in floating point, 0.29 * 100 is just below 29.
    """
    nearest_pct = "int(rint(least(greatest(model_score, 0D), 1D) * 100))"
    return expr(f"{nearest_pct} - if(model_score >= {nearest_pct} / 100, 0, 1)")


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, precision and recall at each `threshold_pct` from 0 to 100 in a single pass."""
    bucketed = scored.select(
        score_to_threshold_pct().alias("threshold_pct"), "is_fraud"
    )
    counts = (
        pad_groups(bucketed, "threshold_pct", range(101))
        .groupBy("threshold_pct")
        .agg(
            expr("count_if(is_fraud = 1) AS frauds"),
            expr("count_if(is_fraud = 0) AS others"),
        )
    )
    # There are at most 102 buckets, so an unpartitioned window is safe.
    window = Window.orderBy("threshold_pct")
    below = window.rowsBetween(Window.unboundedPreceding, -1)
    at_or_above = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    confusion_specs = {
        "tn": ("others", below),
        "fp": ("others", at_or_above),
        "fn": ("frauds", below),
        "tp": ("frauds", at_or_above),
    }
    confusion_cols = [
        coalesce(F.sum(count_col).over(frame), lit(0)).alias(name)
        for name, (count_col, frame) in confusion_specs.items()
    ]
    return add_precision_recall(
        counts.select("threshold_pct", *confusion_cols).filter("threshold_pct >= 0")
    )


def threshold_for_precision(
    scored: DataFrame, target_pcts: Sequence[int] = (50, 80, 90, 95)
) -> DataFrame:
    """Return the lowest threshold that meets each precision target, with its alert metrics, or nulls if none does."""
    points = build_score_curve(scored).withColumn(
        "target_pct", explode(lit(list(target_pcts)))
    )
    qualifying_points = points.filter(
        "100 * frauds_so_far >= target_pct * (frauds_so_far + others_so_far)"
    )
    min_thresholds = (
        pad_groups(qualifying_points, "target_pct", target_pcts)
        .groupBy("target_pct")
        .agg(
            expr("min(model_score) AS threshold"),
            expr("max(frauds_so_far + others_so_far) AS alerts"),
            expr("max(frauds_so_far) AS tp"),
            expr("max(frauds_in_all) AS frauds"),
        )
    )
    return min_thresholds.selectExpr(
        "* EXCEPT (frauds)",
        "tp / alerts AS alert_precision",
        "try_divide(tp, frauds) AS alert_recall",
    )


def threshold_for_savings(
    scored: DataFrame, alert_costs: Sequence[int] = (1, 5, 20, 100)
) -> DataFrame:
    """Return the threshold that maximizes net savings for each per-alert cost, or nulls if none has positive savings.

    A true positive saves its `amount`, rounded to the cent; refunds and missing amounts save nothing. Ties
    are broken by the higher threshold.
    """
    fraud_cents = total(
        rint(greatest(finite_or_default("amount"), lit(0.0)) * 100),
        col("is_fraud") == 1,
    ).alias("cents")
    counts = count_by_score(scored, more=[fraud_cents, count("*").alias("alerts")])
    points = rank_by_score(counts, ["alerts", "frauds", "cents"], ties=())
    outcomes = points.withColumn(
        "alert_cost", explode(lit(list(alert_costs)))
    ).selectExpr(
        "alert_cost",
        "struct((cents_so_far - 100 * alert_cost * alerts_so_far) / 100 AS net_savings, model_score AS threshold,"
        " alerts_so_far AS alerts, frauds_so_far AS tp, cents_so_far / 100 AS caught_amount) AS outcome",
    )
    profitable_outcomes = pad_groups(
        outcomes.filter("outcome.net_savings > 0"), "alert_cost", alert_costs
    )
    return (
        profitable_outcomes.groupBy("alert_cost")
        .agg(F.max("outcome").alias("best"))
        .select("alert_cost", "best.*")
    )


def precision_at_k(
    scored: DataFrame, k: int | None = None, fraction: float = 0.01
) -> DataFrame:
    """Return one row with the precision, recall and minimum score of the top `k` rows, or top `fraction` if `k` is None."""

    def resolve_k(n_rows: Column) -> Column:
        return (
            fraction_to_row_count(n_rows, fraction)
            if k is None
            else least(n_rows, lit(k))
        )

    ranked = rank_by_score(_select_ranking_input(scored), ["is_fraud"], limit=resolve_k)
    return ranked.filter(col("place") == resolve_k(col("group_rows"))).selectExpr(
        *_AT_K_METRICS
    )


def top_k_threshold(
    scored: DataFrame, k: int | None = None, fraction: float = 0.01
) -> DataFrame:
    """Return one row with the minimum score among the top `k` rows. The score is observed, not interpolated."""
    return precision_at_k(scored, k, fraction).select("top_k_threshold")


def precision_by_budget(
    scored: DataFrame, per_milles: Sequence[int] = (1, 5, 10, 50, 100)
) -> DataFrame:
    """Compute `precision_at_k` for several review budgets, given in thousandths of all rows, from a single ranking."""
    max_fraction = max(per_milles) / 1000
    ranked = rank_by_score(
        _select_ranking_input(scored),
        ["is_fraud"],
        limit=lambda n_rows: fraction_to_row_count(n_rows, max_fraction),
    )
    with_budgets = ranked.withColumn("per_mille", explode(lit(list(per_milles))))
    cutoff_rows = with_budgets.filter(
        "place = greatest(group_rows * per_mille DIV 1000, 1)"
    )
    return cutoff_rows.selectExpr("per_mille", *_AT_K_METRICS)


def compute_ranking_metrics(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each group's totals, confusion counts, ROC and PR AUC, and the precision and minimum score of its top 1%.

    Only the per-score counts are ranked. `scored` is scanned a second time to break ties at the top 1% cutoff.
    """
    k = fraction_to_row_count(expr("frauds_in_all + others_in_all"), 0.01)
    remaining_slots = greatest(
        k - expr("frauds_so_far + others_so_far - frauds - others"), lit(0)
    )
    curve = pin(
        build_score_curve(scored, by).withColumn(
            "top_rows", least(remaining_slots, expr("frauds + others"))
        )
    )
    needs_tiebreak = expr(
        "top_rows BETWEEN 1 AND frauds + others - 1 AND least(frauds, others) > 0"
    )
    with_top_frauds = curve.withColumn(
        "top_frauds", when(~needs_tiebreak, least("frauds", "top_rows"))
    )
    return (
        stack(
            with_top_frauds,
            _get_labels_at_cutoffs(scored, curve.filter(needs_tiebreak), by),
        )
        .groupBy(*by)
        .agg(
            *curve_totals(),
            *curve_confusion_counts(threshold),
            roc_area(),
            pr_area(),
            expr("sum(top_frauds) / sum(top_rows) AS precision_at_1pct"),
            expr("min(if(top_rows > 0, model_score, NULL)) AS top_k_threshold"),
        )
    )


def gains_table(scored: DataFrame) -> DataFrame:
    """Return predicted and observed fraud rates per score decile, and the cumulative fraction of fraud `captured`."""
    ranked = rank_by_score(_select_ranking_input(scored), ["is_fraud"])
    return ranked.groupBy(
        expr("int(10 * (place - 1) DIV group_rows + 1) AS decile")
    ).agg(
        count("*").alias("row_count"),
        fraud_count().alias("frauds"),
        F.min("model_score").alias("min_score"),
        avg("model_score").alias("mean_score"),
        avg("is_fraud").alias("fraud_rate"),
        expr("try_divide(max(is_fraud_so_far), max(is_fraud_in_all)) AS captured"),
    )


def _get_labels_at_cutoffs(
    scored: DataFrame, cutoffs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return, as `top_frauds`, the labels of the first `top_rows` rows by `seq` matching each cutoff's group and score."""
    # Serialize the group columns to JSON to make the join key null-safe.
    group_key = to_json(struct(*by), JSON_OPTIONS).alias("_group")
    cutoff_lookup = pin(cutoffs.select(group_key, "model_score", "top_rows"))
    if not row_count(cutoff_lookup):
        return cutoffs.select(*by, lit(0).alias("top_frauds"))
    tied_rows = lookup_join(
        _select_ranking_input(scored, by).select("*", group_key),
        cutoff_lookup,
        ["_group", "model_score"],
        "inner",
    )
    selected_rows = add_cumulative_sums(pin(tied_rows), ["seq"], by=by).filter(
        "place <= top_rows"
    )
    return selected_rows.select(*by, col("is_fraud").alias("top_frauds"))


def _select_ranking_input(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scored.filter(is_labelled()).select(*by, "seq", "model_score", "is_fraud")
