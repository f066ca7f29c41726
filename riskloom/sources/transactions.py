"""Readers for payments in Parquet and CSV files."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from riskloom.operators.cleaning import (
    clean_with_time_source,
    parse_cells,
    warn_missing_columns,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import create_literal_df, stack
from riskloom.schema import RECORD_COLUMNS, REQUIRED_COLUMNS
from riskloom.sources.csv_files import (
    POSITION,
    CsvFiles,
    expand_extra_fields,
    infer_numeric_extras,
)
from riskloom.sources.files import find_data_files, map_files, parquet_columns
from riskloom.sources.workspace import pin, resolve_readable_paths

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")
# Column holding the comma-separated required columns that are missing from a payment's Parquet file.
ABSENT_COLUMNS = "_absent_columns"


class Transactions(NamedTuple):
    """Cleaned payments from an input, with `source_format` and `TIME_SOURCE` columns.

    If the input includes CSV files, `surplus` holds the lines rejected for having too many fields and `header_names`
    lists every column name in those files. CSV payments also have `file_name`, `EXTRA_FIELDS` and `POSITION`.
    """

    payments: DataFrame
    surplus: DataFrame | None = None
    header_names: list[str] | None = None


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files, including hidden ones, with schema merging. Columns missing from a file are null."""
    return spark.read.parquet(*resolve_readable_paths(spark, path), mergeSchema=True)


def read_parquet_payments(
    spark: SparkSession, path: str, run_time: datetime, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Read and clean Parquet files whose schemas may differ, adding `ABSENT_COLUMNS` and `TIME_SOURCE`.

    Each file's footer is checked. Missing required columns are filled for that file's rows only, with a warning.
    """
    raw_df = read_parquet(spark, path)
    columns_by_file = map_files(raw_df, parquet_columns)
    partition_cols = set(raw_df.columns).difference(*columns_by_file.values())
    required_cols = [name for name in REQUIRED_COLUMNS if name not in partition_cols]
    missing_by_file = {
        file: [name for name in required_cols if name not in cols]
        for file, cols in columns_by_file.items()
    }
    warn_missing_columns(missing_by_file, run_time)

    df = raw_df.withColumn(ABSENT_COLUMNS, lit(""))
    if incomplete_files := [
        {"_file": file, ABSENT_COLUMNS: ",".join(cols)}
        for file, cols in missing_by_file.items()
        if cols
    ]:
        lookup_df = pin(
            create_literal_df(
                spark, incomplete_files, f"_file string, {ABSENT_COLUMNS} string"
            )
        )
        with_metadata = raw_df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
        )
        df = (
            lookup_join(with_metadata, lookup_df, ["_file"], spread_by="_row")
            .drop("_file", "_row")
            .fillna("", [ABSENT_COLUMNS])
        )
    types = {**REQUIRED_COLUMNS, **dict(raw_df.dtypes)}
    df = df.withColumns(
        {
            name: lit(None).cast(types[name])
            for name in required_cols
            if name not in raw_df.columns
        }
    )
    # Leave a missing `event_time` null here so that cleaning records it as filled with the run time.
    zero_fill_exprs = {
        name: expr(
            f"if(find_in_set('{name}', {ABSENT_COLUMNS}) > 0, CAST('0' AS {types[name]}), {name})"
        )
        for name in set().union(*missing_by_file.values()) - {"event_time"}
    }
    return clean_with_time_source(
        df.withColumns(zero_fill_exprs), run_time, time_formats
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files into typed columns using each file's own header, without filling missing values.

    `schema` maps non-payment column names to their types. An unlisted column is inferred as double if all its
    values are numeric, and as string otherwise. Missing and unparseable values are null. Lines with more
    fields than their header are dropped with a warning; use `CsvFiles` to retrieve them.
    """
    files = CsvFiles.open(spark, path)
    records, surplus = files.read(lambda cells: parse_cells(cells, time_formats))
    surplus_count, example_file = surplus.agg(count("*"), F.min("file_name")).first()
    if surplus_count:
        log.warning(
            "Left out %d line(s) with more fields than their header, such as in %s",
            surplus_count,
            example_file,
        )
    types = {**dict.fromkeys(infer_numeric_extras(records), "double"), **(schema or {})}
    return expand_extra_fields(records.drop(POSITION), files.header_names(), types)


def read_transactions(
    spark: SparkSession, path: str, run_time: datetime, time_formats: Sequence[str] = ()
) -> Transactions:
    """Read and clean a file, a glob, or a directory of Parquet and CSV files as a single table.

    Raises if the path does not exist, the directory has no supported files, or the file format is unsupported.
    """
    paths = find_data_files(spark, path, FORMATS)
    dfs_by_format = {}
    surplus = None
    header_names = None
    if "parquet" in paths:
        dfs_by_format["parquet"] = read_parquet_payments(
            spark, paths["parquet"], run_time, time_formats
        ).drop(ABSENT_COLUMNS)
    if "csv" in paths:
        files = CsvFiles.open(spark, paths["csv"])
        dfs_by_format["csv"], surplus = files.read_payments(
            run_time, keep_extras=True, time_formats=time_formats
        )
        header_names = files.header_names()
    if len(dfs_by_format) > 1:
        dfs_by_format["parquet"] = _cast_payment_columns(dfs_by_format["parquet"])
    payments = stack(
        *[df.withColumn("source_format", lit(fmt)) for fmt, df in dfs_by_format.items()]
    )
    return Transactions(payments, surplus, header_names)


def _cast_payment_columns(df: DataFrame) -> DataFrame:
    mismatched_cols = [
        name for name, dtype in df.dtypes if RECORD_COLUMNS.get(name, dtype) != dtype
    ]
    return df.withColumns(
        {name: col(name).try_cast(RECORD_COLUMNS[name]) for name in mismatched_cols}
    )
