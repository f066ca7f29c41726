"""Incremental scoring of only the rows affected by a change, with the same result as a full recompute.

No feature looks ahead in time, so inserting or deleting a payment affects only that user's rows from its
event time onward. Those rows need 30 days of full history, and only a row count for anything older.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from riskloom.functions.times import date_of
from riskloom.models.scoring import Model, score_payments
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import stack
from riskloom.operators.windows import LOOKBACK
from riskloom.schema import ALERT_THRESHOLD
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.key_counts import count_rows_per_key
from riskloom.sources.workspace import pin, stage

_WEIGHT = "_stands_for"
_WANTED = "_is_wanted"
_FROM = "_rescore_from"


def score_since(
    payments: DataFrame, start: Column, model: Model, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Score the cleaned payments at or after `start`, using all earlier payments as history."""
    return _score_target_rows(
        stack(*_split_recent_and_older(payments, start)), model, threshold, ("seq",)
    )


def rescore_affected(
    unchanged: DataFrame,
    added: DataFrame,
    model: Model,
    threshold: float = ALERT_THRESHOLD,
    removed: DataFrame | None = None,
    tiebreakers: Sequence[str] = ("seq",),
    user_rows: DataFrame | None = None,
) -> DataFrame:
    """Score the `added` payments and any `unchanged` payments whose features are affected by `added` or `removed`.

    All three hold cleaned payments; only `user_id` and `event_time` are read from `removed`. Store `unchanged`
    with an `event_date` column: Parquet scans can prune older files by date, but not by `timestamp_ntz`.
    If `user_rows` gives the row count (`rows`) of each user in `unchanged`, older files are not read at all.
    """
    changed_df = stack(
        *[
            df.select("user_id", "event_time")
            for df in (added, removed)
            if df is not None
        ]
    )
    start_times = pin(
        changed_df.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min("event_time").alias(_FROM))
    )
    recent_df, older_df = _split_recent_and_older(
        lookup_join(unchanged, start_times, ["user_id"], "inner"), col(_FROM)
    )
    if "event_date" in recent_df.columns:
        recent_df = recent_df.filter(
            col("event_date")
            >= start_times.agg(date_of(F.min(_FROM) - lit(LOOKBACK))).scalar()
        )
    if user_rows is not None:
        recent_df = stage(recent_df)
        older_df = _summarize_older_history(
            user_rows.join(start_times, "user_id"), recent_df
        )
    new_df = added.selectExpr("*", f"1L AS {_WEIGHT}", f"true AS {_WANTED}")
    return _score_target_rows(
        stack(new_df, recent_df.drop(_FROM), older_df), model, threshold, tiebreakers
    )


def rescore_batch(
    history: BatchTable, batch_id: int, model: Model, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Score one batch of an incrementally loaded table of cleaned payments, and rescore the earlier rows it affects."""
    user_rows = count_rows_per_key(history, "user_id", before=batch_id)
    return rescore_affected(
        history.read(batch_id),
        history.read_batch(batch_id),
        model,
        threshold,
        user_rows=user_rows,
    )


def _summarize_older_history(user_counts: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Return one row per user, weighted by the count of older rows and timestamped before all rescored windows."""
    grouped = stack(
        user_counts, recent_df.selectExpr("user_id", "-1L AS rows")
    ).groupBy("user_id")
    return grouped.agg(
        (F.max(_FROM) - lit(2 * LOOKBACK)).alias("event_time"),
        F.sum("rows").alias(_WEIGHT),
    )


def _split_recent_and_older(
    payments: DataFrame, start: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows from `LOOKBACK` before `start` onward, and one weighted summary row per user for older rows."""
    event_time = col("event_time")
    is_recent = event_time >= start - lit(LOOKBACK)
    recent_df = payments.filter(is_recent).withColumns(
        {_WEIGHT: expr("1L"), _WANTED: event_time >= start}
    )
    older_by_user = payments.filter(~is_recent).groupBy("user_id")
    return recent_df, older_by_user.agg(
        F.max(event_time).alias("event_time"), count("*").alias(_WEIGHT)
    )


def _score_target_rows(
    df: DataFrame, model: Model, threshold: float, tiebreakers: Sequence[str]
) -> DataFrame:
    return (
        score_payments(stage(df), model, threshold, tiebreakers, _WEIGHT)
        .filter(_WANTED)
        .drop(_WEIGHT, _WANTED)
    )
