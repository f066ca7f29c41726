"""Shared streaming utilities: file sources, exactly-once table writes and stateful deduplication.

No job sets a watermark. Payments can arrive weeks late and resent ones later still, and none may be
dropped as late data. State therefore grows with the data; store it in RocksDB, as `build_session` does.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct, when
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from riskloom.operators.reshape import stack
from riskloom.schema import to_ddl
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.files import exists
from riskloom.sources.workspace import staging_scope

log = logging.getLogger(__name__)

# Null on a stream's data rows, and set on the count rows that `with_key_totals` adds.
KEY_TOTAL = "_key_total"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LiveTable(NamedTuple):
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: BatchTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def watch_parquet(
    spark: SparkSession,
    folder: str,
    columns: dict[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first, with an explicit schema.

    If a file name contains a glob character such as `[`, Spark reads the other files of that micro-batch twice.
    The jobs in this package are unaffected; in custom jobs, pass each micro-batch through `deduplicate_payments`.

    Files whose names start with '_' or '.' are treated as still being written and are read only once renamed.
    A warning is logged if any such file exists at startup.
    """
    if exists(spark, f"{folder}/[._]*.parquet"):
        log.warning(
            "Parquet files in %s whose names start with '_' or '.' are not read until renamed",
            folder,
        )
    return (
        _build_file_reader(spark, files_per_batch)
        .schema(to_ddl(columns))
        .parquet(folder)
    )


def watch_paths(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each new file in a directory that matches `pattern`, without opening the file."""
    reader = (
        _build_file_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(folder, pathGlobFilter=pattern).select("path")


def start_table_stream(
    stream: DataFrame,
    table: BatchTable,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> LiveTable:
    """Start a query that passes each micro-batch to `write_batch`, whose last step must write that batch to `table`.

    The checkpoint is stored under the table's path, so a restart resumes from it. With a `trigger_interval` such as
    '1 minute', the query runs until it is stopped; otherwise it processes the available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch():
            # This batch was already written before a restart. Spark still needs it consumed to commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with staging_scope(table.spark):
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )
    return LiveTable(triggered_writer.foreachBatch(process_batch).start(), table)


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Drop the exact duplicates that `watch_parquet` may introduce within a micro-batch."""
    return payments.distinct()


def with_key_totals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one row per non-null key in each micro-batch, holding the key's cumulative row count across all batches.

    State holds only keys and counts. Unlike `dropDuplicates`, counting uses partial aggregation before the shuffle.
    """
    return stack(
        stream,
        stream.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias(KEY_TOTAL)),
    )


def filter_first_arrivals(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowest-`seq` row of each new key in a `with_key_totals` micro-batch, plus all rows with a null key.

    A key is new if its cumulative row count equals its row count in this micro-batch.
    """
    columns = [name for name in batch_df.columns if name != KEY_TOTAL]
    is_data_row = col(KEY_TOTAL).isNull()
    null_key_seq = when(expr(" OR ".join(f"{key} IS NULL" for key in keys)), col("seq"))
    first_per_key = batch_df.groupBy(*keys, null_key_seq).agg(
        min_by(struct(*columns), when(is_data_row, col("seq"))).alias("first"),
        (F.max(KEY_TOTAL) == count_if(is_data_row)).alias("is_new"),
    )
    return first_per_key.filter("is_new IS NOT false").select("first.*")


def _build_file_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
