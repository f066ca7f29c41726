"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from riskloom.operators.key_filter import build_bloom_filter
from riskloom.operators.reshape import stack
from riskloom.operators.slicing import plan_slices
from riskloom.sources.workspace import fits_broadcast

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    spread_by: str = "seq",
) -> DataFrame:
    """Join `df`, whose join keys may be heavily skewed, to a `lookup_df` that has few rows per key.

    A pinned lookup table whose measured size is small enough is broadcast, so `df` is scanned once and not shuffled.
    Otherwise hot keys, including null, are salted with a hash of the `spread_by` column to spread them across
    tasks, and only the lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    slice_plan = plan_slices(df, keys, [spread_by])
    if not slice_plan:
        return df.join(lookup_df, list(keys), how)
    n_salts = when(slice_plan.is_busy(), slice_plan.most_per_group).otherwise(1)
    salted = df.withColumn(_SALT, pmod(F.hash(spread_by), n_salts))
    replicated = lookup_df.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi"] = "left",
    spread_by: str = "seq",
) -> DataFrame:
    """Run `lookup_join` against a staged table when many rows of `df` have no match. Join key types must be identical.

    If `lookup_df` is too large to broadcast, a Bloom filter lets unmatched rows skip the shuffle. A left join then
    scans `df` twice.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, how)
    bloom_filter = build_bloom_filter(lookup_df, keys)
    joined = lookup_join(
        bloom_filter.possible_matches(df), lookup_df, keys, how, spread_by
    )
    return stack(joined, bloom_filter.certain_misses(df)) if how == "left" else joined


def average_by_key(
    features: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return one row per non-null key with the mean of every other column. Means of integer columns are truncated.

    `count_as` names an optional extra column with the number of input rows per key.
    """
    mean_aggs = [
        (avg(name).cast("bigint") if data_type.endswith("int") else avg(name)).alias(
            name
        )
        for name, data_type in features.dtypes
        if name not in keys
    ]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    return (
        features.dropna(subset=list(keys)).groupBy(*keys).agg(*count_aggs, *mean_aggs)
    )


def attach_features(
    payments: DataFrame,
    features: DataFrame,
    keys: Sequence[str] = ("user_id", "event_time"),
    fill_value: float = 0,
    collapse: bool = True,
) -> DataFrame:
    """Left join the numeric columns of a feature table to the payments, filling nulls with `fill_value`.

    Feature rows with the same key are averaged first to avoid join fan-out. With `collapse=False`, a payment
    appears once per matching row. Existing payment columns with the same names are replaced.
    """
    lookup_df = average_by_key(features, keys) if collapse else features
    feature_cols = [name for name in lookup_df.columns if name not in keys]
    base_df = payments.drop(*feature_cols)
    return (
        lookup_join(base_df, lookup_df, keys)
        .select(*base_df.columns, *feature_cols)
        .fillna(fill_value, feature_cols)
    )
