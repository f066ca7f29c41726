"""Profiling queries for the payments and their features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import breakdowns, distributions, quality
from riskloom.operators.alerts import filter_alerts
from riskloom.operators.cleaning import (
    clean_for_profiling,
    get_numeric_columns,
    select_numeric,
)
from riskloom.operators.features import (
    DEVICE_COUNT_FEATURES,
    VELOCITY_FEATURES,
    add_amount_anomaly,
    add_features,
    score_by_rules,
)
from riskloom.operators.monitoring import (
    compute_feature_drift,
    compute_feature_separation,
    rule_performance,
)
from riskloom.operators.ordering import preview
from riskloom.operators.windows import LOOKBACK, add_history_features, rolling_mean
from riskloom.plans.profiling import (
    ACTIVITY_COUNT_COLUMNS,
    compute_correlations,
    profile_alert_files,
    build_profile_report,
    stack_sections,
)
from riskloom.plans.scoring import RANGE_COLUMNS
from riskloom.queries.scoring import scored_payments
from riskloom.queries.tables import RUN_TIME, read_cleaned_payments, read_raw_payments
from riskloom.schema import MEASURES
from riskloom.sources.sinks import write_alerts
from riskloom.sources.workspace import pin, make_scratch_path


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw payments."""
    return quality.table_shape(read_raw_payments(spark, data_dir))


def first_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five payments in arrival order."""
    return preview(read_raw_payments(spark, data_dir))


def numeric_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric payment columns, excluding `seq` and the user and device IDs."""
    return select_numeric(_load_profiling_input(spark, data_dir).drop("seq"))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned payments: row count, nulls, duplicate IDs, distinct users and devices, and fraud rate."""
    return quality.quality_summary(read_cleaned_payments(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its present and missing value counts, before imputation."""
    return quality.column_profile(read_raw_payments(spark, data_dir).drop("seq"))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value count for each column that has missing values."""
    return quality.missing_by_column(read_raw_payments(spark, data_dir))


def daily_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing inputs and duplicate IDs per day, to detect outages that would silently inflate rule scores."""
    return quality.daily_quality(read_raw_payments(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    payments_df = _load_profiling_input(spark, data_dir)
    return distributions.describe(
        payments_df, get_numeric_columns(payments_df, exclude=["seq"])
    )


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean of the cleaned measures and the rule score."""
    return distributions.feature_ranges(
        score_by_rules(read_cleaned_payments(spark, data_dir)), RANGE_COLUMNS
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution (fraud vs. non-fraud) of the labelled payments."""
    return breakdowns.class_balance(read_raw_payments(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by hour of day."""
    return breakdowns.hourly_volume(read_raw_payments(spark, data_dir))


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and fraud rate by day of week and hour, to identify peak fraud windows."""
    return breakdowns.aggregate_by_hour_of_week(read_raw_payments(spark, data_dir))


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, total amount and fraud rate by channel, payment method, country and merchant category."""
    return breakdowns.aggregate_by_segment(read_raw_payments(spark, data_dir))


def amount_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin log-scale histogram of the positive amounts."""
    return distributions.log_histogram(read_raw_payments(spark, data_dir))


def velocity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-bin histograms of both velocity features and the rolling device count."""
    features_df = add_history_features(
        read_cleaned_payments(spark, data_dir),
        {**VELOCITY_FEATURES, **DEVICE_COUNT_FEATURES},
    )
    return distributions.histogram(
        pin(features_df.select(*ACTIVITY_COUNT_COLUMNS)), ACTIVITY_COUNT_COLUMNS
    )


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of amount, typing speed, navigation speed and distance, by fraud label."""
    return distributions.box_stats(_load_profiling_input(spark, data_dir), MEASURES)


def amount_ratio_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the ratio of amount to the user's 30-day mean, by fraud label."""
    amount_ratio_df = add_amount_anomaly(
        rolling_mean(read_cleaned_payments(spark, data_dir))
    )
    return distributions.box_stats(amount_ratio_df, ["amount_over_user_avg"]).drop(
        "column_name"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the numeric inputs, the label and the calendar features."""
    return compute_correlations(_load_profiling_input(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of all cleaned and derived numeric features and the label, to detect redundancy."""
    return compute_correlations(add_features(read_cleaned_payments(spark, data_dir)))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric model input separates fraud from non-fraud on its own."""
    return compute_feature_separation(
        add_features(read_cleaned_payments(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric model input in the last 30 days, to help explain score drift."""
    return compute_feature_drift(
        add_features(read_cleaned_payments(spark, data_dir)), RUN_TIME - LOOKBACK
    )


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit counts and fraud metrics for each point value of each rule and of the overall rule score."""
    return rule_performance(score_by_rules(read_cleaned_payments(spark, data_dir)))


def payments_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all profile statistics of the payments in a single table."""
    return build_profile_report(read_raw_payments(spark, data_dir))


def profile_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the alerts to CSV, read them back and return all their profile statistics."""
    output_dir = make_scratch_path(spark, "alert-profile")
    write_alerts(
        pin(filter_alerts(scored_payments(spark, data_dir))), f"{output_dir}/alerts"
    )
    return stack_sections(
        profile_alert_files(
            spark, f"{output_dir}/alerts", f"{output_dir}/reports"
        ).sections
    )


def _load_profiling_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_for_profiling(read_raw_payments(spark, data_dir))
