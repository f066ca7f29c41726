"""Aggregate payment volume, amount and fraud rate by class, time, segment and tier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from riskloom.functions.aggregates import amount_sum, label_aggregates
from riskloom.functions.times import hour_of_day
from riskloom.operators.features import add_calendar_features
from riskloom.schema import TEXT_INPUTS


def class_balance(payments: DataFrame) -> DataFrame:
    """Return the row count of each label and its share of all rows with a non-null label."""
    counts_df = (
        payments.filter("is_fraud IS NOT NULL")
        .groupBy("is_fraud")
        .agg(count("*").alias("row_count"))
    )
    return counts_df.selectExpr("*", "row_count / sum(row_count) OVER () AS share")


def hourly_volume(payments: DataFrame) -> DataFrame:
    """Count payments by hour of day, omitting hours with no payments."""
    timestamped_df = payments.filter("event_time IS NOT NULL")
    return timestamped_df.groupBy(hour_of_day("event_time").alias("hour")).agg(
        count("*").alias("row_count")
    )


def aggregate_by_hour_of_week(payments: DataFrame) -> DataFrame:
    """Compute the row count and fraud rate by hour of week, omitting hours with no payments."""
    calendar_df = add_calendar_features(payments.filter("event_time IS NOT NULL"))
    return calendar_df.groupBy("dayofweek", "hour", "is_weekend").agg(
        count("*").alias("row_count"), *label_aggregates()
    )


def aggregate_totals(payments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, total amount and fraud rate of each group."""
    return payments.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        amount_sum().alias("amount_sum"),
        *label_aggregates()
    )


def aggregate_by_segment(
    payments: DataFrame, dimensions: Sequence[str] = TEXT_INPUTS
) -> DataFrame:
    """Compute `aggregate_totals` for each value of each dimension in a single pass. Null is its own segment."""
    group_cols = ["dimension", "segment"]
    return aggregate_totals(
        payments.unpivot(["amount", "is_fraud"], list(dimensions), *group_cols),
        group_cols,
    )
