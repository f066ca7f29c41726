"""Streaming jobs that maintain alert tables from payments, scores and verdicts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import is_finite
from riskloom.models.rescoring import rescore_batch
from riskloom.models.scoring import Model
from riskloom.operators.alerts import is_alert
from riskloom.operators.cleaning import add_event_date, clean_payments
from riskloom.operators.corrections import attach_verdicts, get_latest_verdicts
from riskloom.operators.reshape import stack
from riskloom.schema import (
    ALERT_THRESHOLD,
    DERIVED_COLUMNS,
    PAYMENT_COLUMNS,
    RULE_SCORE,
    to_ddl,
)
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.workspace import pin, stage
from riskloom.streaming.core import LiveTable, deduplicate_payments, start_table_stream

_ALERT_COLUMNS = (
    "seq",
    "transaction_id",
    "user_id",
    "event_time",
    RULE_SCORE,
    "model_score",
)
_OUTCOME_SCHEMA = "seq bigint, transaction_id string, model_score double, outcome string, decided_at timestamp_ntz"


def score_live(
    payments: DataFrame,
    model: Model,
    output: str,
    run_time: datetime,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = None,
) -> LiveTable:
    """Score a payment stream and maintain the alerts for all payments so far in the `alerts` table under `output`.

    A late-arriving payment changes the features of the user's later payments, so it can insert, update or delete
    their alerts. The required history is stored in the `payments` table and never has to fit in a single task.
    """
    spark = payments.sparkSession
    types = {**PAYMENT_COLUMNS, **DERIVED_COLUMNS}
    history = BatchTable(spark, f"{output}/payments")
    alerts = BatchTable(
        spark,
        f"{output}/alerts",
        ["seq"],
        to_ddl({name: types[name] for name in _ALERT_COLUMNS}),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.write(batch_id, add_event_date(deduplicate_payments(batch_df)))
        rescored = rescore_batch(history, batch_id, model, threshold)
        updates = pin(rescored.select(*_ALERT_COLUMNS))
        is_flagged = is_alert(threshold)
        alerts.write(
            batch_id,
            updates.filter(is_flagged),
            updates.filter(~is_flagged).join(alerts.read(), "seq", "semi"),
        )

    return start_table_stream(
        clean_payments(payments, run_time), alerts, write_batch, every
    )


def track_alert_outcomes(
    payments: DataFrame,
    score_log: DataFrame,
    verdicts: DataFrame,
    output: str,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = None,
) -> LiveTable:
    """Upsert every logged alert and its current outcome into the `outcomes` table under `output`.

    The outcome is 'confirmed' or 'cleared' according to the latest verdict for the transaction id, or 'open' if
    there is none. The three streams may lag each other by any amount. A payment scored more than once keeps
    its highest score. Each micro-batch shuffles only the stored rows that match its own transactions.
    """
    spark = payments.sparkSession
    verdict_log = BatchTable(spark, f"{output}/verdicts")
    outcomes = BatchTable(spark, f"{output}/outcomes", ["seq"], _OUTCOME_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = pin(batch_df)
        verdict_log.write(batch_id, get_latest_verdicts(events))
        affected_alerts = outcomes.read_matching(
            _stage_transaction_ids(verdict_log.read_batch(batch_id)), spread_by="seq"
        )
        candidates = stack(events.filter("seq IS NOT NULL"), affected_alerts)
        alerts = pin(
            candidates.groupBy("seq", "transaction_id").agg(
                F.max("model_score").alias("model_score")
            )
        )
        matching_verdicts = stage(
            verdict_log.read_matching(
                _stage_transaction_ids(alerts), spread_by="update_id"
            )
        )
        updates = attach_verdicts(alerts, matching_verdicts).selectExpr(
            *alerts.columns,
            "CASE verdict.is_fraud WHEN 1 THEN 'confirmed' WHEN 0 THEN 'cleared' ELSE 'open' END AS outcome",
            "verdict.decided_at",
        )
        outcomes.write(batch_id, updates)

    return start_table_stream(
        stack(_match_alerts(payments, score_log, threshold), verdicts),
        outcomes,
        write_batch,
        every,
    )


def _stage_transaction_ids(df: DataFrame) -> DataFrame:
    return stage(df.select("transaction_id").dropna().distinct())


def _match_alerts(
    payments: DataFrame, score_log: DataFrame, threshold: float
) -> DataFrame:
    """Emit an alert once both its payment and score have arrived. Unlike a join, this keeps one state row per `seq`."""
    high_scores = score_log.filter(
        is_finite("model_score") & is_alert(threshold)
    ).select("seq", "model_score")
    unioned = stack(
        payments.selectExpr("seq", "transaction_id", "true AS is_paid"), high_scores
    )
    matched = unioned.groupBy("seq").agg(
        *[F.max(name).alias(name) for name in unioned.columns[1:]]
    )
    return matched.filter("is_paid AND model_score IS NOT NULL").drop("is_paid")
