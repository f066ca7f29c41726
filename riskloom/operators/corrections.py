"""Apply payment corrections and late-arriving fraud verdicts to stored payments.

Each stored payment has an `origin`: 'kept' if it is from the initial load, or 'updated' or 'inserted' if it is
from a delivery of corrections. Deliveries have their own sequence numbers, so the key of a stored row is
(`origin`, `seq`). Updates are incremental and idempotent: only changed rows are returned, and replaying the
same input returns none.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, expr, max_by, struct

from riskloom.functions.values import is_labelled
from riskloom.operators.duplicates import transaction_dedup_keys
from riskloom.operators.joins import lookup_join
from riskloom.schema import PAYMENT_COLUMNS
from riskloom.sources.workspace import pin

STORED_KEY = ["origin", "seq"]


class ChangeSet(NamedTuple):
    """Rows to insert into and delete from the stored payments."""

    added: DataFrame
    removed: DataFrame


def add_storage_columns(payments: DataFrame, origin: str = "'kept'") -> DataFrame:
    """Add the storage columns: `origin` (given as a SQL expression), the original label and null verdict metadata."""
    return payments.selectExpr(
        *PAYMENT_COLUMNS,
        f"{origin} AS origin",
        "is_fraud AS previous_label",
        "CAST(NULL AS bigint) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS decided_at",
    )


def delivery_changes(stored: DataFrame, delivery: DataFrame) -> ChangeSet:
    """Compute the change set for an upsert on `transaction_id`.

    For each id, the update with the highest `seq` replaces all stored rows with that id, unless that update or
    a later one is already stored. An update with a null id matches nothing and is inserted only once.
    `removed` contains the stored key, `transaction_id`, `user_id` and `event_time`.
    """
    latest_df = delivery.groupBy(*transaction_dedup_keys()).agg(
        max_by(struct("*"), "seq").alias("update")
    )
    updates = pin(latest_df.select("update.*"))
    update_keys = updates.filter("transaction_id IS NOT NULL").selectExpr(
        "transaction_id", "seq AS update_seq"
    )
    candidates = stored.select(*STORED_KEY, "transaction_id", "user_id", "event_time")
    matched_df = lookup_join(candidates, pin(update_keys), ["transaction_id"], "inner")
    matched_df = pin(
        matched_df.withColumn(
            "is_outdated", expr("origin = 'kept' OR seq < update_seq")
        )
    )

    matched_ids = matched_df.groupBy("transaction_id").agg(
        bool_and("is_outdated").alias("replaces")
    )
    inserted_without_id = stored.filter("origin != 'kept' AND transaction_id IS NULL")
    pending_df = lookup_join(updates, matched_ids, ["transaction_id"]).filter(
        "replaces IS NOT false"
    )
    added_df = add_storage_columns(
        pending_df.join(inserted_without_id, "seq", "anti"),
        origin="if(replaces, 'updated', 'inserted')",
    )
    return ChangeSet(
        added_df, matched_df.filter("is_outdated").drop("update_seq", "is_outdated")
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest labelled verdict for each transaction id.

    A null `decided_at` counts as oldest, and ties are broken by the highest `update_id`.
    """
    labelled_df = verdicts.filter(col("transaction_id").isNotNull() & is_labelled())
    latest_verdict = F.max(
        struct("decided_at", "update_id", "is_fraud", "fraud_type")
    ).alias("verdict")
    return (
        labelled_df.groupBy("transaction_id")
        .agg(latest_verdict)
        .select("transaction_id", "verdict.*")
    )


def attach_verdicts(
    payments: DataFrame, verdicts: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the latest verdict for each payment's transaction id as the struct column `verdict`."""
    latest_verdicts = get_latest_verdicts(verdicts).selectExpr(
        "transaction_id", "struct(*) AS verdict"
    )
    return lookup_join(payments, latest_verdicts, ["transaction_id"], how)


def get_relabelled_rows(stored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the stored payments that have a newer verdict, with that verdict applied."""
    is_newer = "(verdict.decided_at, verdict.update_id) > (decided_at, update_id)"
    outdated_df = attach_verdicts(stored, verdicts, "inner").filter(is_newer)
    verdict_cols = {
        name: col(f"verdict.{name}")
        for name in ("is_fraud", "fraud_type", "update_id", "decided_at")
    }
    return outdated_df.withColumns(verdict_cols).select(*stored.columns)


def with_current_labels(
    scored_df: DataFrame, payments: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Replace `is_fraud` in logged scores with `logged` (the original label) and `current` (after any verdict)."""
    verdicts_by_seq = attach_verdicts(
        payments.select("seq", "transaction_id"), verdicts, "inner"
    ).select("seq", "verdict")
    label_cols = {
        "logged": col("is_fraud"),
        "current": coalesce("verdict.is_fraud", "is_fraud"),
    }
    return (
        scored_df.join(verdicts_by_seq, "seq", "left")
        .withColumns(label_cols)
        .drop("verdict", "is_fraud")
    )
