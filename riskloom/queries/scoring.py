"""Queries that score the payments with the stored model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.explanations import explain_alerts, permutation_importance
from riskloom.operators import alerts
from riskloom.operators.features import add_features
from riskloom.plans.backfill import backfill_days
from riskloom.plans.scoring import (
    RUN_METADATA_COLUMNS,
    ScoringRun,
    score_and_flag_payments,
    rescore_with_imputation,
    run_scoring,
    score_text_export,
)
from riskloom.queries.tables import (
    RUN_TIME,
    read_cleaned_payments,
    read_raw_payments,
    read_table,
    load_stored_model,
    get_table_path,
)
from riskloom.schema import RULE_SCORE
from riskloom.sources.workspace import make_scratch_path

DAY_FIRST_FORMATS = ("dd/MM/yyyy", "dd/MM/yyyy HH:mm", "dd/MM/yyyy HH:mm:ss")

# Output columns for queries that return a persisted table of scored payments.
SCORED_TABLE_VIEW = (
    "seq",
    "event_date",
    "tx_count_1d",
    "avg_amount_30d",
    "unique_devices_30d",
    "velocity_1h",
    "velocity_24h",
    RULE_SCORE,
    "model_score",
    "selected_flag",
)


def scored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment, cleaned and scored, with all 16 derived columns."""
    return score_and_flag_payments(
        read_raw_payments(spark, data_dir), load_stored_model(spark, data_dir), RUN_TIME
    )


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's fraud probability and alert flag."""
    return scored_payments(spark, data_dir).select(
        "seq", "model_score", "selected_flag"
    )


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring alerts."""
    return alerts.top_alerts(scored_payments(spark, data_dir))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of alerts and their fraud rate."""
    return alerts.summarize_alerts(scored_payments(spark, data_dir))


def score_and_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the alerts read back from its CSV output."""
    return _run_scoring_job(spark, data_dir).alerts


def scoring_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return its saved summary: data quality, ranking metrics, confusion matrix and alerts."""
    return (
        _run_scoring_job(spark, data_dir).report["summary"].drop(*RUN_METADATA_COLUMNS)
    )


def backfill_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the December 2023 scores, using their full history, into a date-partitioned table."""
    payments_df = read_raw_payments(spark, data_dir)
    model = load_stored_model(spark, data_dir)
    date_range = date(2023, 12, 1), date(2023, 12, 31)
    backfilled_df = backfill_days(
        payments_df,
        model,
        make_scratch_path(spark, "scored-by-day"),
        *date_range,
        RUN_TIME
    )
    return backfilled_df.select(*SCORED_TABLE_VIEW)


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's signed contribution to each alert's score."""
    return explain_alerts(
        add_features(read_cleaned_payments(spark, data_dir)),
        load_stored_model(spark, data_dir),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permutation importance of each model input, measured by its effect on ranking quality."""
    return permutation_importance(
        add_features(read_cleaned_payments(spark, data_dir)),
        load_stored_model(spark, data_dir),
    )


def score_with_time_formats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text export, accepting day-first date formats, and report the source of each event time."""
    text_df = read_table(spark, data_dir, "payments_text")
    model = load_stored_model(spark, data_dir)
    scored_df = score_text_export(
        text_df,
        model,
        make_scratch_path(spark, "text-scoring"),
        RUN_TIME,
        DAY_FIRST_FORMATS,
    )
    count_columns = ("tx_count_1d", "velocity_1h", "velocity_24h")
    return scored_df.select(
        "seq",
        "event_time",
        "time_source",
        *count_columns,
        RULE_SCORE,
        "model_score",
        "selected_flag"
    )


def impute_and_rescore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore with missing speeds and distances imputed from per-user medians, and report which alerts change."""
    return rescore_with_imputation(
        read_raw_payments(spark, data_dir), load_stored_model(spark, data_dir), RUN_TIME
    )


def _run_scoring_job(spark: SparkSession, data_dir: str) -> ScoringRun:
    payments_path = get_table_path(data_dir, "payments")
    model_path = get_table_path(data_dir, "model_trees")
    return run_scoring(
        spark, payments_path, model_path, make_scratch_path(spark, "scoring"), RUN_TIME
    )
