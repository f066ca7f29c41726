"""Queries that apply corrected or late-arriving payments and label updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.corrections import (
    add_storage_columns,
    delivery_changes,
    with_current_labels,
)
from riskloom.operators.monitoring import compare_label_sets
from riskloom.plans.corrections import AlertBook, PaymentStore
from riskloom.queries.tables import (
    RUN_TIME,
    read_logged_scores,
    read_raw_payments,
    read_table,
    load_stored_model,
)
from riskloom.schema import PAYMENT_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources.workspace import make_scratch_path


def merge_payment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving payments, and return all stored payments with their `origin`."""
    store = _create_payment_store(spark, data_dir)
    store.merge_delivery(read_table(spark, data_dir, "payment_updates"))
    return store.read().select(*PAYMENT_COLUMNS, "origin")


def merge_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge label updates, and return each payment's previous label, current label and the update applied."""
    store = _create_payment_store(spark, data_dir)
    store.merge_verdicts(read_table(spark, data_dir, "label_updates"))
    label_columns = ("is_fraud", "fraud_type", "update_id", "decided_at")
    return store.read().select(
        "seq", "transaction_id", "previous_label", *label_columns
    )


def rescore_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised or withdrawn by payment updates, including on the affected users' other payments."""
    stored_df = add_storage_columns(read_raw_payments(spark, data_dir))
    alert_book = AlertBook(
        spark,
        make_scratch_path(spark, "alert-book"),
        load_stored_model(spark, data_dir),
        RUN_TIME,
    )
    updates_df = read_table(spark, data_dir, "payment_updates")
    tasks = {
        "alerts": partial(alert_book.build, stored_df),
        "changes": partial(delivery_changes, stored_df, updates_df),
    }
    return alert_book.revise(stored_df, run_concurrently(spark, tasks)["changes"])


def metrics_after_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the external model against both its logged labels and the updated labels."""
    label_updates_df = read_table(spark, data_dir, "label_updates")
    relabelled_df = with_current_labels(
        read_logged_scores(spark, data_dir),
        read_raw_payments(spark, data_dir),
        label_updates_df,
    )
    return compare_label_sets(relabelled_df, ["logged", "current"])


def _create_payment_store(spark: SparkSession, data_dir: str) -> PaymentStore:
    store = PaymentStore(spark, make_scratch_path(spark, "payment-store"))
    store.load(read_raw_payments(spark, data_dir))
    return store
