"""Evaluation and alerting queries on the scores logged by an external model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import metrics, monitoring
from riskloom.operators.alerts import attach_scores, sessionize_alerts, logged_alerts
from riskloom.operators.breakdowns import aggregate_totals
from riskloom.operators.ordering import select_top_fraction
from riskloom.plans.exports import export_alerts_from_log, export_risk_tiers
from riskloom.queries.tables import read_logged_scores, read_raw_payments, read_table
from riskloom.schema import TEXT_INPUTS
from riskloom.sources.workspace import make_scratch_path


def export_logged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payments flagged by the external model to CSV and read them back."""
    return export_alerts_from_log(
        *_read_payments_and_score_log(spark, data_dir),
        make_scratch_path(spark, "logged-alerts")
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts into cases, so that a burst of alerts is reviewed only once."""
    return sessionize_alerts(
        logged_alerts(*_read_payments_and_score_log(spark, data_dir))
    )


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every payment with its risk tier, and return the payment count, total amount and fraud rate per tier."""
    return aggregate_totals(
        export_risk_tiers(
            *_read_payments_and_score_log(spark, data_dir),
            make_scratch_path(spark, "tiers")
        ),
        ["tier"],
    )


def top_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 1% of logged scores with their ranks."""
    top_df = select_top_fraction(
        read_logged_scores(spark, data_dir).select("seq", "model_score", "is_fraud")
    )
    return top_df.selectExpr("seq", "place AS score_rank", "model_score", "is_fraud")


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 1% of scores with payment details for analyst review."""
    return monitoring.review_queue(
        read_logged_scores(spark, data_dir), read_raw_payments(spark, data_dir)
    )


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and the score threshold for the top 1% and nearby review budgets."""
    return metrics.precision_by_budget(read_logged_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall and ROC curves."""
    return metrics.pr_curve(read_logged_scores(spark, data_dir))


def ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and PR AUC."""
    return metrics.compute_auc_metrics(read_logged_scores(spark, data_dir))


def confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert count, confusion matrix, precision and recall at the alert threshold."""
    return metrics.confusion_matrix(read_logged_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at thresholds from 0 to 1."""
    return metrics.threshold_sweep(read_logged_scores(spark, data_dir))


def threshold_for_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest thresholds that achieve 50%, 80%, 90% and 95% precision."""
    return metrics.threshold_for_precision(read_logged_scores(spark, data_dir))


def threshold_for_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that maximize net savings at per-alert costs of 1, 5, 20 and 100."""
    amounts_df = read_raw_payments(spark, data_dir).select("seq", "amount")
    return metrics.threshold_for_savings(
        read_logged_scores(spark, data_dir).join(amounts_df, "seq")
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains table: predicted, observed and cumulative captured fraud per score decile."""
    return metrics.gains_table(read_logged_scores(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model metrics by channel, payment method, country and merchant category."""
    segments_df = read_raw_payments(spark, data_dir).select("seq", *TEXT_INPUTS)
    return monitoring.segment_metrics(
        read_logged_scores(spark, data_dir).join(segments_df, "seq")
    )


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics per day."""
    return monitoring.daily_metrics(read_logged_scores(spark, data_dir))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion and challenger models, including the frauds that only one of them detects."""
    return monitoring.compare_scorers(read_logged_scores(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly score drift (population stability index), using the first month as the baseline."""
    return monitoring.weekly_drift(read_logged_scores(spark, data_dir))


def recall_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert recall and the caught and missed amounts per fraud type."""
    return monitoring.fraud_type_recall(
        attach_scores(*_read_payments_and_score_log(spark, data_dir))
    )


def _read_payments_and_score_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw_payments(spark, data_dir), read_table(spark, data_dir, "score_log")
