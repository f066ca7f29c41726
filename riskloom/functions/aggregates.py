"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from riskloom.functions.values import (
    ColumnOrName,
    column,
    finite_or_default,
    is_labelled,
)


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the value over the rows that match the condition. Returns 0 rather than null if there are none."""
    filtered_value = value if condition is None else when(condition, column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def amount_sum(condition: Column | None = None) -> Column:
    """Sum `amount`, treating null and non-finite values as 0."""
    return total(finite_or_default("amount"), condition)


def fraud_count() -> Column:
    """Count the rows labelled as fraud."""
    return count_if(col("is_fraud") == 1)


def fraud_share() -> Column:
    """Return the fraud rate among labelled rows, or null if no row is labelled."""
    return try_divide(fraud_count(), count_if(is_labelled()))


def label_aggregates() -> list[Column]:
    """Return the aggregate columns `labelled`, `frauds` and `fraud_rate`."""
    return [
        count_if(is_labelled()).alias("labelled"),
        fraud_count().alias("frauds"),
        fraud_share().alias("fraud_rate"),
    ]


def confusion_counts(flagged: Column) -> list[Column]:
    """Return the confusion matrix counts `tn`, `fp`, `fn` and `tp`. Unlabelled rows are excluded."""
    label, not_flagged = col("is_fraud"), ~flagged
    fraud, legit = label == 1, label == 0
    cells = {
        "tn": not_flagged & legit,
        "fp": flagged & legit,
        "fn": not_flagged & fraud,
        "tp": flagged & fraud,
    }
    return [count_if(condition).alias(name) for name, condition in cells.items()]
