"""Output writers. Each writer reads its output back and returns it.

Writers overwrite previous output at the target path, but raise if the path contains anything else.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from riskloom.functions.values import column, quoted
from riskloom.operators.cleaning import add_event_date
from riskloom.operators.ordering import sort_by_time
from riskloom.operators.reshape import create_empty_df
from riskloom.schema import DERIVED_COLUMNS, PAYMENT_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources.files import exists, list_names

_SPARK_METADATA_PREFIXES = ("_", "._", ".part-", ".spark-staging")

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A null sentinel that matches no real value lets the reader distinguish a quoted empty string from null.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\0\0",
}


def check_safe_to_overwrite(
    spark: SparkSession, path: str, data_prefixes: tuple[str, ...] = ("part-",)
) -> None:
    """Raise unless every entry in `path` starts with one of `data_prefixes` or is Spark metadata."""
    unexpected = [
        name
        for name in list_names(spark, path)
        if not name.startswith(data_prefixes + _SPARK_METADATA_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"Refusing to replace {path}: {unexpected[0]} is not earlier output"
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write several tables concurrently, each to a subdirectory named after it."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{folder}/{name}")

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in builders}
    )


def write_by_day(df: DataFrame, path: str) -> DataFrame:
    """Write payments as a Parquet table partitioned by `event_date`."""
    dated_df = add_event_date(df)
    _write_date_partitions(dated_df, path, "static")
    return df.sparkSession.read.schema(dated_df.schema).parquet(path)


def overwrite_date_partitions(
    df: DataFrame, path: str, days: Iterable[date]
) -> DataFrame:
    """Overwrite the `event_date` partitions for `days` with `df`, leaving other partitions unchanged."""
    spark = df.sparkSession
    dated_df = add_event_date(df)
    written_days = _write_date_partitions(dated_df, path, "dynamic")
    # Dynamic overwrite only replaces partitions that receive rows, so clear those that are now empty explicitly.
    for day in set(days) - written_days:
        if exists(spark, f"{path}/event_date={day}"):
            write_table(
                create_empty_df(spark, dated_df.drop("event_date").schema),
                f"{path}/event_date={day}",
            )
    return spark.read.schema(dated_df.schema).parquet(path)


def write_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Write alerts as CSV files with a header. Reading the files in name order yields the rows in time order.

    Nested columns are serialized as JSON strings because CSV does not support them.
    """
    check_safe_to_overwrite(alerts.sparkSession, path)
    nested_cols = [
        field.name
        for field in alerts.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    serialized_df = alerts.withColumns(
        {name: to_json(column(name)) for name in nested_cols}
    )
    sort_by_time(serialized_df).write.mode("overwrite").options(
        **_CSV_WRITE_OPTIONS
    ).csv(path)
    return read_alerts(alerts.sparkSession, path, serialized_df.schema)


def read_alerts(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read `write_alerts` output. Without a schema, known columns get their standard types and others are strings."""
    if schema is None:
        column_types = {**PAYMENT_COLUMNS, **DERIVED_COLUMNS}
        column_names = spark.read.options(**_CSV_READ_OPTIONS).csv(path).columns
        schema = ", ".join(
            f"{quoted(name)} {column_types.get(name, 'string')}"
            for name in column_names
        )
    return spark.read.options(**_CSV_READ_OPTIONS).schema(schema).csv(path)


def _write_date_partitions(df: DataFrame, path: str, overwrite_mode: str) -> set[date]:
    """Write `df` partitioned by `event_date` and return the dates that received rows."""
    check_safe_to_overwrite(df.sparkSession, path, ("event_date=",))
    observation = Observation()
    # Rebalance to avoid small files and to split any date that is too large for one task.
    rebalanced_df = df.hint("rebalance", "event_date").observe(
        observation, collect_set("event_date").alias("days")
    )
    writer = rebalanced_df.write.partitionBy("event_date").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.mode("overwrite").parquet(path)
    return set(observation.get["days"])
