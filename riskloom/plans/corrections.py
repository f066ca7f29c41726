"""Jobs that merge corrections and verdicts into the payment store and keep its alerts in sync."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riskloom.models.rescoring import rescore_affected
from riskloom.models.scoring import Model, score_payments
from riskloom.operators.alerts import is_alert
from riskloom.operators.cleaning import coerce_numeric, parse_event_time
from riskloom.operators.corrections import (
    STORED_KEY,
    ChangeSet,
    add_storage_columns,
    delivery_changes,
    get_relabelled_rows,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import stack
from riskloom.schema import ALERT_THRESHOLD
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.workspace import pin

# When a user's payments share a timestamp, rows from the initial load sort before rows from later deliveries.
_TIEBREAK_COLUMNS = ("_is_update", "seq")
_SCORE_COLUMNS = (*STORED_KEY, "transaction_id", "model_score")


class PaymentStore:
    """The raw payments table at `path`. Each change is idempotent and written as one atomic batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, STORED_KEY)

    def read(self) -> DataFrame:
        """Return the payments, each with its `origin`, `previous_label` and current verdict."""
        return self._table.read()

    def load(self, payments: DataFrame) -> None:
        """Overwrite the store with `payments`."""
        self._table.replace(add_storage_columns(payments))

    def merge_delivery(
        self, delivery: DataFrame, alert_book: "AlertBook | None" = None
    ) -> DataFrame | None:
        """Upsert corrected and late payments. If `alert_book` is given, also update it and return the alert changes."""
        stored = self.read()
        changes = delivery_changes(stored, delivery)
        # Write the store last, so that a retry after a failure computes the same changes and can finish both updates.
        alert_changes = alert_book.revise(stored, changes) if alert_book else None
        self._table.write(self._table.next_batch(), changes.added, changes.removed)
        return alert_changes

    def merge_verdicts(self, verdicts: DataFrame) -> None:
        """Update each payment's label from its latest verdict, regardless of the order in which verdicts arrive."""
        self._table.write(
            self._table.next_batch(), get_relabelled_rows(self.read(), verdicts)
        )


class AlertBook:
    """Alert state at `path`: scores of stored payments, transaction ids with active alerts, and an alert change log.

    An id has an active alert if any of its rows reaches the threshold. Rows with a null id only contribute
    to features. Call `build` again after changing the model, run time or threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model,
        run_time: datetime,
        threshold: float = ALERT_THRESHOLD,
    ) -> None:
        self.scores = BatchTable(spark, f"{path}/scores", STORED_KEY)
        self.alerts = BatchTable(spark, f"{path}/alerts", ["transaction_id"])
        self.change_log = BatchTable(spark, f"{path}/alert_changes")
        self._model = model
        self._run_time = run_time
        self._threshold = threshold

    def build(self, stored: DataFrame) -> None:
        """Score all stored payments and overwrite the scores and alerts tables."""
        scored = score_payments(
            self._cleaned(stored), self._model, self._threshold, _TIEBREAK_COLUMNS
        )
        batch_id = self.scores.replace(scored.select(*_SCORE_COLUMNS))
        flagged = self.scores.read().filter(is_alert(self._threshold))
        self.alerts.replace(
            flagged.select("transaction_id").dropna().distinct(), at_least=batch_id
        )

    def revise(self, stored: DataFrame, changes: ChangeSet) -> DataFrame:
        """Rescore the rows affected by `changes` to `stored`, and return the ids with 'raised' or 'withdrawn' alerts."""
        unchanged = stored.join(changes.removed, STORED_KEY, "anti")
        removed = parse_event_time(changes.removed, self._run_time)
        rescored = rescore_affected(
            self._cleaned(unchanged),
            self._cleaned(changes.added),
            self._model,
            self._threshold,
            removed,
            _TIEBREAK_COLUMNS,
        )
        # The write to the alerts table commits the batch. Anything an interrupted run wrote before that is rewritten.
        batch_id = self.alerts.next_batch()
        self.scores.write(
            batch_id, rescored.select(*_SCORE_COLUMNS), removed, redo=True
        )
        old_scores = self.scores.read(before=batch_id)
        new_scores = self.scores.read_batch(batch_id)
        self.change_log.write(
            batch_id, self._flips(old_scores, new_scores, removed), redo=True
        )
        alert_changes = self.change_log.read_batch(batch_id)
        is_raised = col("alert_change") == "raised"
        self.alerts.write(
            batch_id,
            alert_changes.filter(is_raised).select("transaction_id"),
            alert_changes.filter(~is_raised),
        )
        return alert_changes

    def _cleaned(self, stored: DataFrame) -> DataFrame:
        return coerce_numeric(parse_event_time(stored, self._run_time)).withColumn(
            _TIEBREAK_COLUMNS[0], col("origin") != "kept"
        )

    def _flips(
        self, old_scores: DataFrame, new_scores: DataFrame, removed: DataFrame
    ) -> DataFrame:
        """Find alert changes by comparing the maximum old and new score of each id with a rescored or removed row."""
        affected = stack(new_scores, removed).selectExpr(
            *STORED_KEY, "transaction_id", "true AS is_touched"
        )
        old_rows = lookup_join(
            old_scores,
            pin(affected.select("transaction_id").distinct()),
            ["transaction_id"],
            "semi",
        )
        carried_over = old_rows.join(
            affected.drop("transaction_id"), STORED_KEY, "left"
        ).selectExpr(
            "transaction_id",
            "model_score AS old_score",
            "if(is_touched, NULL, model_score) AS new_score",
        )
        new_rows = new_scores.filter("transaction_id IS NOT NULL").selectExpr(
            "transaction_id", "model_score AS new_score"
        )
        max_scores = (
            stack(carried_over, new_rows)
            .groupBy("transaction_id")
            .agg(
                F.max("old_score").alias("old_score"),
                F.max("new_score").alias("new_score"),
            )
        )
        was_flagged = (col("old_score") >= self._threshold).eqNullSafe(True)
        is_flagged = (col("new_score") >= self._threshold).eqNullSafe(True)
        alert_change = (
            when(is_flagged, "raised").otherwise("withdrawn").alias("alert_change")
        )
        return max_scores.filter(was_flagged != is_flagged).select(
            "transaction_id", alert_change, "old_score", "new_score"
        )
