"""Backfill job: rescore a date range in a scored table that is partitioned by date."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.times import DAY, timestamp_lit
from riskloom.models.rescoring import score_since
from riskloom.models.scoring import Model
from riskloom.operators.cleaning import clean_payments
from riskloom.schema import ALERT_THRESHOLD
from riskloom.sources.sinks import overwrite_date_partitions


def backfill_days(
    payments: DataFrame,
    model: Model,
    table_path: str,
    first_day: date,
    last_day: date,
    run_time: datetime,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Score `first_day` through `last_day` using full history, and overwrite only those partitions at `table_path`.

    Returns the stored rows for those days, which match the result of scoring all `payments`.
    """
    if last_day < first_day:
        raise ValueError(
            f"The last day, {last_day}, lies before the first, {first_day}"
        )
    start, end = (
        timestamp_lit(datetime.combine(day, time.min))
        for day in (first_day, last_day + DAY)
    )
    scored = score_since(
        clean_payments(payments, run_time).filter(col("event_time") < end),
        start,
        model,
        threshold,
    )
    days = [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]
    return overwrite_date_partitions(scored, table_path, days).filter(
        col("event_date").between(first_day, last_day)
    )
