"""Streaming jobs that maintain hourly and daily aggregates, including arbitrarily late data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, lit

from riskloom.functions.aggregates import amount_sum, confusion_counts, fraud_count
from riskloom.functions.times import date_of, start_of_hour
from riskloom.functions.values import is_finite
from riskloom.operators.alerts import is_alert
from riskloom.operators.reshape import stack
from riskloom.schema import ALERT_THRESHOLD
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.workspace import stage
from riskloom.streaming.core import (
    KEY_TOTAL,
    LiveTable,
    deduplicate_payments,
    filter_first_arrivals,
    start_table_stream,
    with_key_totals,
)


def track_hourly_volume(
    payments: DataFrame, output: str, every: str | None = None
) -> LiveTable:
    """Maintain row count, fraud count, exact distinct users and total amount per hour in the table at `output`."""
    payments_with_hour = payments.filter("event_time IS NOT NULL").withColumn(
        "hour_start", start_of_hour("event_time")
    )
    user_hour_keys = ["hour_start", "user_id"]

    def union_payments_and_new_user_hours(batch_df: DataFrame) -> DataFrame:
        batch_df = stage(batch_df)
        new_payments = deduplicate_payments(
            batch_df.filter(f"{KEY_TOTAL} IS NULL").drop("user_id")
        )
        return stack(
            new_payments,
            filter_first_arrivals(
                batch_df.filter("user_id IS NOT NULL"), user_hour_keys
            ).select(*user_hour_keys),
        )

    agg_exprs = [
        count("seq").alias("row_count"),
        fraud_count().alias("frauds"),
        count("user_id").alias("unique_users"),
        amount_sum().alias("amount_sum"),
    ]
    events = with_key_totals(
        payments_with_hour.select(*user_hour_keys, "seq", "is_fraud", "amount"),
        user_hour_keys,
    )
    return _track_totals(
        events,
        union_payments_and_new_user_hours,
        "hour_start",
        agg_exprs,
        output,
        every,
    )


def track_alert_rates(
    score_log: DataFrame,
    output: str,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = None,
) -> LiveTable:
    """Maintain daily alert and confusion matrix counts in the table at `output`, deduplicating rows by `seq`."""
    valid_scores = score_log.filter(is_finite("model_score"))
    dated_scores = valid_scores.select(
        "seq", date_of("scored_at").alias("score_date"), "model_score", "is_fraud"
    )
    is_flagged = is_alert(threshold)
    agg_exprs = [
        count("*").alias("row_count"),
        count_if(is_flagged).alias("alerts"),
        *confusion_counts(is_flagged),
    ]
    events = with_key_totals(dated_scores, ["seq"])
    return _track_totals(
        events,
        lambda df: filter_first_arrivals(df, ["seq"]),
        "score_date",
        agg_exprs,
        output,
        every,
    )


def _track_totals(
    events: DataFrame,
    prepare_batch: Callable[[DataFrame], DataFrame],
    period_col: str,
    agg_exprs: Sequence[Column],
    output: str,
    every: str | None,
) -> LiveTable:
    """Aggregate each micro-batch after `prepare_batch`, add it to the stored totals and upsert the affected periods."""
    schema = events.groupBy(period_col).agg(*agg_exprs).schema
    table = BatchTable(events.sparkSession, output, [period_col], schema)
    merge_exprs = [
        F.sum(name).alias(name) for name in schema.names if name != period_col
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            prepare_batch(batch_df)
            .groupBy(period_col)
            .agg(*agg_exprs, lit(True).alias("is_touched"))
        )
        grouped = stack(increments, table.read()).groupBy(period_col)
        totals = grouped.agg(*merge_exprs, bool_or("is_touched").alias("is_touched"))
        table.write(batch_id, totals.filter("is_touched").drop("is_touched"))

    return start_table_stream(events, table, write_batch, every)
