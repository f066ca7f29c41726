"""Streaming jobs that compute payment features on arrival. Payments must arrive in `seq` order across micro-batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.arrival_windows import compute_arrival_windows
from riskloom.operators.cleaning import add_event_date, coerce_numeric, parse_event_time
from riskloom.operators.ordering import add_cumulative_sums
from riskloom.operators.reshape import stack
from riskloom.schema import ENTITY_IDS
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.key_counts import count_rows_per_key
from riskloom.sources.workspace import pin
from riskloom.streaming.core import (
    LiveTable,
    deduplicate_payments,
    filter_first_arrivals,
    start_table_stream,
    with_key_totals,
)

_VELOCITY_SCHEMA = (
    "seq bigint, user_id bigint, event_time timestamp_ntz, amount double,"
    " seen_1h bigint, seen_24h bigint, seen_avg_amount_30d double, event_date date"
)
_DEVICE_SCHEMA = "user_id bigint, device_id bigint, seq bigint, event_time timestamp_ntz, devices_so_far bigint"


def track_velocity(
    payments: DataFrame, output: str, run_time: datetime, every: str | None = None
) -> LiveTable:
    """Append each payment, with its velocities and 30-day mean amount as of arrival, to the table at `output`.

    Rows are never updated. The table stores their event time and amount, so it also serves as the stream's history.
    """
    table = BatchTable(payments.sparkSession, output, schema=_VELOCITY_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_id,
            add_event_date(
                compute_arrival_windows(deduplicate_payments(batch_df), table.read())
            ),
        )

    events = payments.select("seq", "user_id", "event_time", "amount")
    return start_table_stream(
        coerce_numeric(parse_event_time(events, run_time), ["amount"]),
        table,
        write_batch,
        every,
    )


def track_new_devices(
    payments: DataFrame, output: str, every: str | None = None
) -> LiveTable:
    """Append each user's first use of a device, with the user's running device count, to the table at `output`."""
    table = BatchTable(payments.sparkSession, output, schema=_DEVICE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_uses = pin(filter_first_arrivals(batch_df, ENTITY_IDS))
        prior_counts = count_rows_per_key(table, "user_id", batch_id).join(
            first_uses.select("user_id").distinct(), "user_id", "semi"
        )
        # The row holding a user's prior device count has a null `seq`, so it sorts before the new devices.
        prior_device_counts = prior_counts.withColumnRenamed("rows", "devices")
        increments = stack(
            first_uses.withColumn("devices", expr("1L")), prior_device_counts
        )
        running_counts = add_cumulative_sums(
            pin(increments), ["seq"], ["devices"], by=["user_id"]
        )
        table.write(
            batch_id,
            running_counts.filter("seq IS NOT NULL").select(
                *first_uses.columns, "devices_so_far"
            ),
        )

    device_events = payments.dropna(subset=list(ENTITY_IDS)).select(
        *ENTITY_IDS, "seq", "event_time"
    )
    return start_table_stream(
        with_key_totals(device_events, ENTITY_IDS), table, write_batch, every
    )
