"""Streaming jobs that ingest payments from a CSV landing directory and deduplicate resent transactions."""

import time
from collections.abc import Sequence
from datetime import datetime
from threading import Thread

from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import RECORD_COLUMNS, to_ddl
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.files import copy_hidden_files, touch
from riskloom.streaming.core import (
    LiveTable,
    filter_first_arrivals,
    start_table_stream,
    watch_paths,
    with_key_totals,
)

_HIDDEN_FILE_POLL_SECONDS = 10


def ingest_csv_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    run_time: datetime,
    files_per_batch: int = 10_000,
    every: str | None = None,
    time_formats: Sequence[str] = (),
) -> LiveTable:
    """Append the cleaned records of each new `.csv` file in `folder` exactly once to `payments` under `output`.

    Files must appear atomically, e.g. by a rename. Lines with too many fields go to the `surplus_lines` table.
    Spark ignores file names that start with '_' or '.', so such files are first copied to `revealed`.
    """
    payments = BatchTable(
        spark,
        f"{output}/payments",
        schema=to_ddl({"file_name": "string", **RECORD_COLUMNS}),
    )
    surplus = BatchTable(spark, f"{output}/surplus_lines")

    def write_batch(new_files: DataFrame, batch_id: int) -> None:
        # The stream yields paths rather than lines because Spark lists files twice if a name has a glob character.
        paths = {path for (path,) in new_files.collect()}
        parsed = CsvFiles.named(spark, sorted(paths)).read_payments(
            run_time, time_formats=time_formats
        )
        surplus.write(batch_id, parsed.surplus)
        payments.write(batch_id, parsed.records)

    def sync_hidden_files() -> None:
        copy_hidden_files(spark, f"{folder}/[._]*.csv", lambda: f"{output}/revealed")

    def poll_hidden_files() -> None:
        while live_table.query.isActive:
            sync_hidden_files()
            time.sleep(_HIDDEN_FILE_POLL_SECONDS)

    touch(spark, f"{output}/revealed/_watched")
    sync_hidden_files()
    visible_files, copied_files = (
        watch_paths(spark, path, "*.csv", files_per_batch)
        for path in (folder, f"{output}/revealed")
    )
    live_table = start_table_stream(
        visible_files.union(copied_files), payments, write_batch, every
    )
    if every is not None:
        Thread(target=poll_hidden_files, daemon=True).start()
    return live_table


def drop_resent_payments(
    payments: DataFrame, output: str, every: str | None = None
) -> LiveTable:
    """Deduplicate by transaction id, appending first arrivals and all rows with a null id to the table at `output`."""
    table = BatchTable(payments.sparkSession, output, schema=payments.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, filter_first_arrivals(batch_df, ["transaction_id"]))

    return start_table_stream(
        with_key_totals(payments, ["transaction_id"]), table, write_batch, every
    )
