"""Scoring job: read payment files, then write alert files and a run report."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnan,
    lit,
    monotonically_increasing_id,
    when,
)

from riskloom.functions.times import timestamp_lit
from riskloom.functions.values import column
from riskloom.models.scoring import (
    Model,
    load_model,
    score_payments,
    score_transactions,
)
from riskloom.operators.alerts import filter_alerts, top_alerts
from riskloom.operators.cleaning import (
    TIME_SOURCE,
    clean_payments,
    clean_with_time_source,
)
from riskloom.operators.distributions import feature_ranges
from riskloom.operators.features import add_rule_score
from riskloom.operators.habits import SENSOR_COLUMNS, impute_user_medians
from riskloom.operators.metrics import compute_ranking_metrics
from riskloom.operators.quality import quality_summary
from riskloom.operators.reshape import cross_join_single_rows
from riskloom.schema import (
    ALERT_THRESHOLD,
    ENTITY_IDS,
    MEASURES,
    REQUIRED_COLUMNS,
    RULE_SCORE,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import POSITION, expand_extra_fields
from riskloom.sources.sinks import write_alerts, write_table, write_tables
from riskloom.sources.transactions import Transactions, read_transactions
from riskloom.sources.workspace import pin, stage, staging_scope

log = logging.getLogger(__name__)

RANGE_COLUMNS = (*MEASURES, RULE_SCORE)
RUN_METADATA_COLUMNS = ("run_time", "input_path", "model_path", "threshold")

_RECORD_NO_COL = "_record_no"
# The columns whose values the report reads. For all other columns, it only counts missing values.
_REPORT_COLUMNS = (
    "seq",
    "transaction_id",
    *ENTITY_IDS,
    *RANGE_COLUMNS,
    "is_fraud",
    "model_score",
    "selected_flag",
    _RECORD_NO_COL,
    TIME_SOURCE,
)
_PLACEHOLDERS_BY_TYPE = {
    "string": "",
    "int": "0",
    "bigint": "0",
    "double": "0",
    "timestamp_ntz": "1970-01-01",
}


class ScoringRun(NamedTuple):
    """The result of a run: all scored payments (if kept), the written alerts, and the report tables by name."""

    scored: DataFrame | None
    alerts: DataFrame
    report: dict[str, DataFrame]


def score_and_flag_payments(
    payments: DataFrame,
    model: Model,
    run_time: datetime,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Clean raw payments, derive their features, score them and flag alerts. Returns one row per input row."""
    return score_payments(clean_payments(payments, run_time), model, threshold)


def run_scoring(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    run_time: datetime,
    threshold: float = ALERT_THRESHOLD,
    with_report: bool = True,
    time_formats: Sequence[str] = (),
    keep_scored: bool = False,
) -> ScoringRun:
    """Score all payments at `input_path` and write the results under `output_path`, overwriting previous output.

    `alerts` contains the flagged rows with all their columns as CSV, `report` the summary, feature ranges
    and top alerts, and `surplus_lines` the CSV lines with too many fields. Timestamps that are missing or match
    neither ISO 8601 nor one of the `time_formats` default to `run_time`, with a warning. Labels are used only in
    the report, so they may be missing. Staging tables are deleted unless `keep_scored` is set, in which case all
    scored payments are returned.
    """
    model = load_model(spark, model_path)
    run_metadata = dict(
        zip(
            RUN_METADATA_COLUMNS,
            (timestamp_lit(run_time), lit(input_path), lit(model_path), lit(threshold)),
        )
    )
    with nullcontext() if keep_scored else staging_scope(spark):
        source = read_transactions(spark, input_path, run_time, time_formats)
        staged = _score_source(source, model, threshold, keep_scored)
        scored = staged.drop(TIME_SOURCE)
        tasks = {
            "alerts": partial(
                write_alerts,
                filter_alerts(scored).drop(_RECORD_NO_COL),
                f"{output_path}/alerts",
            ),
            "warning": partial(_warn_on_filled_timestamps, staged),
        }
        if source.surplus is not None:
            tasks["surplus"] = partial(
                write_table, source.surplus, f"{output_path}/surplus_lines"
            )
        if with_report:
            tasks["report"] = partial(
                _write_report,
                _ensure_seq(scored),
                threshold,
                run_metadata,
                f"{output_path}/report",
            )
        results = run_concurrently(spark, tasks)
    return ScoringRun(
        scored.drop(_RECORD_NO_COL) if keep_scored else None,
        results["alerts"],
        results.get("report", {}),
    )


def score_text_export(
    raw_df: DataFrame,
    model: Model,
    output_path: str,
    run_time: datetime,
    time_formats: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Score a table of raw strings, write `alerts` under `output_path`, and return every row with its `time_source`."""
    payments = stage(
        clean_with_time_source(raw_df, run_time, time_formats, from_cells=True)
    )
    scored = stage(score_payments(payments, model, threshold))
    _warn_on_filled_timestamps(scored)
    write_alerts(filter_alerts(scored).drop(TIME_SOURCE), f"{output_path}/alerts")
    return scored.withColumnRenamed(TIME_SOURCE, "time_source")


def rescore_with_imputation(
    payments: DataFrame,
    model: Model,
    run_time: datetime,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Score raw payments twice: with missing speeds and distances imputed from per-user medians, and zero-filled.

    `alert_change` shows whether an alert was 'raised' or 'withdrawn' by imputation. No window feature reads those
    columns, so both scores share one pass over the user histories.
    """
    zero_filled = score_and_flag_payments(
        stage(impute_user_medians(payments)), model, run_time
    )
    imputed = zero_filled.withColumns(
        {name: col(f"{name}_filled") for name in SENSOR_COLUMNS}
    )
    rescored = score_transactions(
        add_rule_score(imputed.withColumnRenamed("model_score", "zero_fill_score")),
        model,
    )
    is_flagged = col("model_score") >= threshold
    was_flagged = col("zero_fill_score") >= threshold
    alert_change = (
        when(is_flagged == was_flagged, "none")
        .when(is_flagged, "raised")
        .otherwise("withdrawn")
        .alias("alert_change")
    )
    return rescored.select(
        "seq",
        *SENSOR_COLUMNS,
        "imputed",
        RULE_SCORE,
        "model_score",
        "zero_fill_score",
        alert_change,
    )


def build_evaluation_report(
    scored: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Summarize scored payments in one row: data quality, ranking metrics, confusion matrix counts and alerts.

    Metrics use the labelled rows and are null where undefined. `scored` is read more than once.
    """
    quality = quality_summary(
        scored, more=[expr("count_if(selected_flag = 1) AS alerts")]
    )
    tasks = {
        "quality": partial(pin, quality),
        "ranking": lambda: pin(compute_ranking_metrics(scored, threshold=threshold)),
    }
    return cross_join_single_rows(
        *run_concurrently(scored.sparkSession, tasks).values()
    ).selectExpr(
        *quality.columns[:-1],
        *(
            "pr_auc",
            "roc_auc",
            "precision_at_1pct",
            "top_k_threshold",
            "tn",
            "fp",
            "fn",
            "tp",
            "alerts",
        ),
        "try_divide(tp, tp + fp) AS alert_fraud_rate",
    )


def _warn_on_filled_timestamps(scored: DataFrame) -> None:
    if filled_count := scored.filter(col(TIME_SOURCE) == "filled").count():
        log.warning(
            "%d payment(s) have no readable time and are dated with the run time",
            filled_count,
        )


def _mask_non_alert_values(scored: DataFrame) -> DataFrame:
    """Replace unused values in non-alert rows with a constant, which Parquet compresses to almost nothing."""
    masked_cols = {}
    for name, data_type in scored.dtypes:
        if name not in _REPORT_COLUMNS and data_type in _PLACEHOLDERS_BY_TYPE:
            value = column(name)
            is_missing = (
                value.isNull() | isnan(value)
                if data_type == "double"
                else value.isNull()
            )
            placeholder = lit(_PLACEHOLDERS_BY_TYPE[data_type]).cast(data_type)
            masked_cols[name] = when(
                (col("selected_flag") == 1) | is_missing, value
            ).otherwise(placeholder)
    return scored.withColumns(masked_cols)


def _score_source(
    source: Transactions, model: Model, threshold: float, keep_scored: bool
) -> DataFrame:
    """Score the input once and stage the result for reuse by all outputs.

    If rows have no `seq`, a user's payments with the same timestamp are ordered by their column values, so the
    result does not depend on file or line order. A record number breaks ties between exact duplicates.
    """
    payments, tiebreak_cols = source.payments.drop("source_format"), ["seq"]
    if POSITION in payments.columns:
        payments = payments.withColumn(
            _RECORD_NO_COL, col(f"{POSITION}.record_no")
        ).drop(POSITION, "file_name")
    elif "seq" not in payments.columns:
        payments = stage(
            payments.withColumn(_RECORD_NO_COL, monotonically_increasing_id())
        )
    if _RECORD_NO_COL in payments.columns:
        value_cols = [
            name for name in REQUIRED_COLUMNS if name not in ("user_id", "event_time")
        ]
        tiebreak_cols = [
            name
            for name in ("seq", *value_cols, _RECORD_NO_COL)
            if name in payments.columns
        ]
    scored = score_payments(payments, model, threshold, tiebreak_cols)
    if source.header_names is not None:
        scored = expand_extra_fields(scored, source.header_names)
    return stage(scored if keep_scored else _mask_non_alert_values(scored))


def _ensure_seq(scored: DataFrame) -> DataFrame:
    """Set `seq`, which breaks ties between equal scores, to the record number where one is available."""
    seq_candidates = [
        col(name).try_cast("bigint")
        for name in (_RECORD_NO_COL, "seq")
        if name in scored.columns
    ]
    return scored.withColumn("seq", coalesce(*seq_candidates)).drop(_RECORD_NO_COL)


def _write_report(
    scored: DataFrame, threshold: float, details: dict[str, Column], folder: str
) -> dict[str, DataFrame]:
    builders = {
        "summary": lambda: build_evaluation_report(scored, threshold).withColumns(
            details
        ),
        "feature_ranges": lambda: feature_ranges(scored, RANGE_COLUMNS),
        "top_alerts": lambda: top_alerts(scored),
    }
    return write_tables(scored.sparkSession, builders, folder)
