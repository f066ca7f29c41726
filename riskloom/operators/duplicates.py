"""Duplicate payment detection and removal. Partial aggregation combines any number of duplicates before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, min_by, struct, when

from riskloom.operators.joins import lookup_join


def transaction_dedup_keys() -> list[Column]:
    """Return keys that group rows by transaction ID, putting each row with a null ID in its own group."""
    transaction_id = col("transaction_id")
    return [
        transaction_id,
        when(transaction_id.isNull(), col("seq")).alias("_seq_without_id"),
    ]


def deduplicate_transactions(payments: DataFrame) -> DataFrame:
    """Keep the earliest row for each transaction ID, and count the dropped duplicates in `repeats`.

    Null timestamps sort last and ties are broken by the lowest `seq`. Rows with a null ID are all kept.
    """
    sort_key = expr("struct(event_time IS NULL, event_time, seq)")
    deduplicated = payments.groupBy(*transaction_dedup_keys()).agg(
        min_by(struct("*"), sort_key).alias("first"), (count("*") - 1).alias("repeats")
    )
    return deduplicated.select("first.*", "repeats")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-null key that occurs more than once, with its `group_size`."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence, with that key's `group_size`."""
    return lookup_join(df, find_duplicate_keys(df, keys), keys, "inner")
