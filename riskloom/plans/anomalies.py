"""Anomaly detection job: rank payments by unusual behaviour to surface fraud that is not yet labelled."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from riskloom.functions.amounts import amount_ratio
from riskloom.models.anomaly import SIGNALS, AnomalyBaseline
from riskloom.operators.cleaning import parse_event_time
from riskloom.operators.features import MEAN_AMOUNT_FEATURES, VELOCITY_FEATURES
from riskloom.operators.ordering import rank_by_score
from riskloom.operators.windows import add_history_features
from riskloom.sources.workspace import pin


def rank_anomalies(
    payments: DataFrame, model_path: str, run_time: datetime
) -> DataFrame:
    """Fit a baseline on the payments, save it to `model_path`, and rank the payments by deviation from it.

    Returns one row per payment with its 1-based `anomaly_rank`, its score and each signal's contribution in bits.
    """
    signals = pin(build_behaviour_signals(payments, run_time))
    baseline = AnomalyBaseline.fit(signals)
    baseline.save(payments.sparkSession, model_path)
    output_cols = [
        "anomaly_score",
        "main_signal",
        *[f"{signal}_bits" for signal in SIGNALS],
    ]
    ranked = rank_by_score(
        baseline.score(signals).select("seq", "user_id", *output_cols),
        score="anomaly_score",
    )
    return ranked.selectExpr("seq", "user_id", "place AS anomaly_rank", *output_cols)


def build_behaviour_signals(payments: DataFrame, run_time: datetime) -> DataFrame:
    """Compute each payment's signals. Missing signals stay null, because zero-filled values would look anomalous."""
    flagged = payments.withColumn(
        "_is_placed", expr("user_id IS NOT NULL AND event_time IS NOT NULL")
    )
    with_history = add_history_features(
        parse_event_time(flagged, run_time),
        {**MEAN_AMOUNT_FEATURES, **VELOCITY_FEATURES},
    )
    history_signals = {
        "amount_over_user_avg": amount_ratio("amount", "avg_amount_30d"),
        "velocity_1h": col("velocity_1h"),
    }
    masked_signals = {
        name: when(col("_is_placed"), value) for name, value in history_signals.items()
    }
    return with_history.withColumns(masked_signals).select("seq", "user_id", *SIGNALS)
