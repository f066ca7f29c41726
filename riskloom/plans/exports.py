"""Jobs that export payments to downstream systems. Each overwrites its previous output and returns what it wrote."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.operators.alerts import (
    DEFAULT_TIERS,
    summarize_alerts,
    attach_scores,
    logged_alerts,
    assign_risk_tiers,
)
from riskloom.operators.cleaning import parse_event_time
from riskloom.operators.entities import compute_user_baselines
from riskloom.operators.ordering import add_cumulative_sums
from riskloom.schema import ALERT_THRESHOLD
from riskloom.sources.sinks import write_alerts, write_table
from riskloom.sources.workspace import pin

log = logging.getLogger(__name__)


def export_alerts_from_log(
    payments: DataFrame,
    score_log: DataFrame,
    output_path: str,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Write the payments flagged by an external scorer to CSV, unchanged, and log the alert count."""
    alerts = pin(logged_alerts(payments, score_log, threshold))
    written = write_alerts(alerts, output_path)
    log.info(
        "Exported %d alerts with a fraud rate of %s to %s",
        *summarize_alerts(alerts).first(),
        output_path
    )
    return written


def export_in_time_order(
    payments: DataFrame, output_path: str, run_time: datetime
) -> DataFrame:
    """Write all payments with a `row_no` ordered by event time and `seq`. File names sort in `row_no` order."""
    numbered = add_cumulative_sums(
        parse_event_time(payments, run_time), ["event_time", "seq"]
    )
    return write_table(
        numbered.withColumnRenamed("place", "row_no").drop("group_rows"), output_path
    )


def export_risk_tiers(
    payments: DataFrame,
    score_log: DataFrame,
    output_path: str,
    tiers: Mapping[str, float] = DEFAULT_TIERS,
) -> DataFrame:
    """Write every payment with its logged score and risk tier."""
    return write_table(
        assign_risk_tiers(attach_scores(payments, score_log), tiers), output_path
    )


def export_user_snapshot(
    payments: DataFrame, output_path: str, run_time: datetime
) -> DataFrame:
    """Write each user's velocity, spending and device baseline as of the run time."""
    return write_table(compute_user_baselines(payments, run_time), output_path)
