"""Queries that parse, deduplicate, enrich and export raw payments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import total
from riskloom.operators.cleaning import clean_payments, parse_cells, parse_event_time
from riskloom.operators.duplicates import find_duplicate_rows, deduplicate_transactions
from riskloom.operators.joins import attach_features, average_by_key
from riskloom.plans.exports import export_in_time_order
from riskloom.plans.intake import audit_coercion
from riskloom.queries.tables import RUN_TIME, read_raw_payments, read_table
from riskloom.sources.workspace import pin, make_scratch_path

log = logging.getLogger(__name__)

_USER_AND_TIME = ["user_id", "event_time"]


def clean_text_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string payment columns to their types and fill missing values with the defaults used for scoring."""
    return clean_payments(
        parse_cells(read_table(spark, data_dir, "payments_text")), RUN_TIME
    )


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and valid values in each column that is cast from a string."""
    return audit_coercion(
        read_table(spark, data_dir, "payments_text"),
        make_scratch_path(spark, "unreadable-cells"),
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest row for each transaction ID, with its duplicate count."""
    return deduplicate_transactions(read_raw_payments(spark, data_dir))


def duplicate_user_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with a duplicate (user_id, event_time) key, which would cause fan-out in a join on that key."""
    columns = ["seq", "transaction_id", *_USER_AND_TIME]
    payments_df = parse_event_time(
        read_raw_payments(spark, data_dir).select(*columns), RUN_TIME
    )
    return find_duplicate_rows(payments_df, _USER_AND_TIME).select(
        *columns, "group_size"
    )


def collapsed_login_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate login signals to one row per (user_id, event_time)."""
    return average_by_key(
        read_table(spark, data_dir, "login_signals"),
        _USER_AND_TIME,
        count_as="signal_rows",
    )


def attach_login_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the count and mean of login signals on (user_id, event_time), keeping one row per payment."""
    signals_df = pin(collapsed_login_signals(spark, data_dir))
    (duplicate_row_count,) = (
        signals_df.filter("signal_rows > 1").agg(total("signal_rows")).first()
    )
    level = logging.WARNING if duplicate_row_count else logging.INFO
    log.log(
        level,
        "%d signal rows share their user and time with another",
        duplicate_row_count,
    )
    payments_df = read_raw_payments(spark, data_dir).select("seq", *_USER_AND_TIME)
    return attach_features(payments_df, signals_df, _USER_AND_TIME, collapse=False)


def time_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments globally sorted by event time, and return each payment's row number."""
    exported_df = export_in_time_order(
        read_raw_payments(spark, data_dir),
        make_scratch_path(spark, "time-ordered"),
        RUN_TIME,
    )
    return exported_df.select(
        "seq", "row_no", "event_time", "transaction_id", "user_id"
    )
