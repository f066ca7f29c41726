"""Incremental scoring: keep a scored table up to date as new loads of payments arrive."""

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.rescoring import rescore_batch
from riskloom.models.scoring import Model
from riskloom.operators.cleaning import add_event_date, clean_payments
from riskloom.schema import ALERT_THRESHOLD
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.files import list_names, touch
from riskloom.sources.workspace import staging_scope


def get_scored_table(spark: SparkSession, state_path: str) -> BatchTable:
    """Return the table of scored payments, keyed by `seq`, that `score_load` maintains under `state_path`."""
    return BatchTable(spark, f"{state_path}/scored", key=["seq"])


def score_load(
    new_payments: DataFrame,
    load_id: str,
    model: Model,
    state_path: str,
    run_time: datetime,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Add a load of new payments to the scored table, rescore the affected rows, and return the updated table.

    Each load is stored once per `load_id` and then scored. Reruns are idempotent, and every run first
    completes any work left by an interrupted one. All runs should use the same model and run time.
    """
    spark = new_payments.sparkSession
    cleaned = add_event_date(clean_payments(new_payments, run_time))
    payments_table = BatchTable(spark, f"{state_path}/payments", schema=cleaned.schema)
    _store_load_idempotently(cleaned, load_id, payments_table, f"{state_path}/loads")

    scored_table = get_scored_table(spark, state_path)
    first_unscored_id = scored_table.next_batch()
    for batch_id in payments_table.batches():
        if batch_id < first_unscored_id:
            continue
        with staging_scope(spark):
            scored_table.write(
                batch_id, rescore_batch(payments_table, batch_id, model, threshold)
            )
    return scored_table.read()


def _store_load_idempotently(
    new_payments: DataFrame, load_id: str, payments_table: BatchTable, marker_dir: str
) -> None:
    """Store a load unless it is already stored. Each attempt creates an empty marker file `<batch id>-<load id>`."""
    spark = new_payments.sparkSession
    encoded_load_id = quote(load_id, safe="")
    markers = [file_name.split("-", 1) for file_name in list_names(spark, marker_dir)]
    load_id_by_batch = {
        int(batch_id): marker_load_id for batch_id, marker_load_id in markers
    }
    if not any(
        load_id_by_batch.get(batch_id) == encoded_load_id
        for batch_id in payments_table.batches()
    ):
        batch_id = max(load_id_by_batch, default=-1) + 1
        touch(spark, f"{marker_dir}/{batch_id}-{encoded_load_id}")
        payments_table.write(batch_id, new_payments)
