"""Queries that compute per-payment features and rule scores."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.rules import POINT_COLUMNS
from riskloom.functions.times import DAY
from riskloom.operators.cleaning import parse_event_time
from riskloom.operators.features import (
    DEVICE_ACTIVITY_FEATURES,
    VELOCITY_FEATURES,
    add_amount_anomaly,
    add_calendar_features,
    add_features,
    score_by_rules,
    select_model_features,
)
from riskloom.operators.habits import compute_speed_zscores, count_known_fraud
from riskloom.operators.ordering import top_rows
from riskloom.operators.windows import (
    add_history_features,
    rolling_distinct,
    rolling_mean,
    running_count,
    window_count,
)
from riskloom.queries.tables import (
    RUN_TIME,
    read_cleaned_payments,
    read_raw_payments,
    read_table,
)
from riskloom.schema import RULE_SCORE


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, day of week and weekend flag of each payment."""
    return add_calendar_features(read_cleaned_payments(spark, data_dir)).select(
        "seq", "hour", "dayofweek", "is_weekend"
    )


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running payment count over each user's full history."""
    return running_count(read_cleaned_payments(spark, data_dir)).select(
        "seq", "user_id", "tx_count_1d", "tx_count_7d"
    )


def amount_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the user's 30-day rolling mean, and flag ratios above 5."""
    anomaly_df = add_amount_anomaly(
        rolling_mean(read_cleaned_payments(spark, data_dir))
    )
    ratio_columns = (
        "amount_over_user_avg",
        "amount_over_user_avg_log1p",
        "is_amount_5x_user_avg",
    )
    return anomaly_df.select(
        "seq", "amount", "avg_amount_30d", *ratio_columns, "log_amount"
    )


def rolling_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the user's distinct devices over the trailing 30 days."""
    return rolling_distinct(read_cleaned_payments(spark, data_dir)).select(
        "seq", "user_id", "unique_devices_30d"
    )


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the user's payments over the trailing 1-hour and 24-hour windows."""
    return add_history_features(
        read_cleaned_payments(spark, data_dir), VELOCITY_FEATURES
    ).select("seq", "user_id", *VELOCITY_FEATURES)


def long_velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the user's payments over the trailing 7-day and 30-day windows."""
    velocity_features = {
        "velocity_7d": window_count(7 * DAY),
        "velocity_30d": window_count(30 * DAY),
    }
    return add_history_features(
        read_cleaned_payments(spark, data_dir), velocity_features
    ).select("seq", "user_id", *velocity_features)


def device_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the device's recent payments and distinct users to detect one device trying many accounts."""
    device_activity_df = add_history_features(
        read_cleaned_payments(spark, data_dir),
        DEVICE_ACTIVITY_FEATURES,
        keys=["device_id"],
    )
    return device_activity_df.select("seq", "device_id", *DEVICE_ACTIVITY_FEATURES)


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points from each of the six rules and the total rule score."""
    return score_by_rules(read_cleaned_payments(spark, data_dir)).select(
        "seq", *POINT_COLUMNS, RULE_SCORE
    )


def top_rule_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 payments by rule score, with the points per rule. Does not require a model."""
    scored_df = score_by_rules(read_cleaned_payments(spark, data_dir))
    report_df = scored_df.select(
        "seq", "transaction_id", "user_id", *POINT_COLUMNS, RULE_SCORE
    )
    return top_rows(report_df, 20, RULE_SCORE, "risk_rank")


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 input features of the fraud model."""
    return select_model_features(
        add_features(read_cleaned_payments(spark, data_dir)), keep=["seq"]
    )


def user_habit_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typing and navigation speed z-scores against the user's earlier payments, a signal of account takeover."""
    return compute_speed_zscores(
        parse_event_time(read_raw_payments(spark, data_dir), RUN_TIME)
    )


def known_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time counts of confirmed fraud for each payment's user and device."""
    payments_df = parse_event_time(read_raw_payments(spark, data_dir), RUN_TIME)
    return count_known_fraud(payments_df, read_table(spark, data_dir, "label_updates"))
