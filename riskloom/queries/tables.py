"""Readers for the tables in a data directory, each stored as `<name>.parquet`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.forest import Forest
from riskloom.operators.alerts import clean_score_log
from riskloom.operators.cleaning import clean_payments
from riskloom.schema import (
    PAYMENT_COLUMNS,
    RECORD_COLUMNS,
    SCORE_LOG_COLUMNS,
    VERDICT_COLUMNS,
    to_ddl,
)

# As-of timestamp for the queries. Also the default event time for payments without a valid one.
RUN_TIME = datetime(2024, 2, 1)

TABLE_COLUMNS = {
    "payments": PAYMENT_COLUMNS,
    "payment_updates": PAYMENT_COLUMNS,
    "payments_text": {"seq": "bigint", **dict.fromkeys(RECORD_COLUMNS, "string")},
    "label_updates": VERDICT_COLUMNS,
    "login_signals": {
        "user_id": "bigint",
        "event_time": "timestamp_ntz",
        "failed_logins": "int",
    },
    "score_log": SCORE_LOG_COLUMNS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, without cleaning it."""
    return spark.read.schema(to_ddl(TABLE_COLUMNS[table_name])).parquet(
        get_table_path(data_dir, table_name)
    )


def read_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payments table."""
    return read_table(spark, data_dir, "payments")


def read_cleaned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments and clean them for scoring."""
    return clean_payments(read_raw_payments(spark, data_dir), RUN_TIME)


def read_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external scorer's log, deduplicated and filtered to finite scores."""
    return clean_score_log(read_table(spark, data_dir, "score_log"))


def load_stored_model(spark: SparkSession, data_dir: str) -> Forest:
    """Load the boosted tree model from the `model_trees` table."""
    return Forest.load(spark, get_table_path(data_dir, "model_trees"))
