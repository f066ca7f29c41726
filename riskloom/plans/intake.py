"""Ingestion jobs for raw payment data: consolidate an input directory and audit string values before casting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from riskloom.functions.aggregates import amount_sum
from riskloom.operators.cleaning import TIME_SOURCE, unreadable_cells
from riskloom.operators.quality import cell_status_counts
from riskloom.sources.sinks import write_by_day, write_table
from riskloom.sources.transactions import read_transactions


def consolidate(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_time: datetime,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean all Parquet and CSV payments at `input_path` into one date-partitioned table, and return it.

    The table is written to `payments` under `output_path`, and CSV lines with too many fields to `surplus_lines`.
    A rerun overwrites both. Rows are not deduplicated, so the table produces the same scores as the input.
    """
    source = read_transactions(spark, input_path, run_time, time_formats)
    if source.surplus is not None:
        write_table(source.surplus, f"{output_path}/surplus_lines")
    return write_by_day(source.payments.drop(TIME_SOURCE), f"{output_path}/payments")


def summarize_daily_intake(consolidated: DataFrame) -> DataFrame:
    """Return row count, distinct users and total amount per day and source format, to reconcile with the sources."""
    return consolidated.groupBy("event_date", "source_format").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("unique_users"),
        amount_sum().alias("amount_sum"),
    )


def audit_coercion(raw_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Count the values per column that casting would replace or lose, and write unparseable ones to `quarantine_path`."""
    return cell_status_counts(
        raw_df, write_table(unreadable_cells(raw_df), quarantine_path)
    )
