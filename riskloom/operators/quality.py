"""Data quality metrics: table size, missing values, duplicate IDs and distinct entity counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    when,
    zip_with,
)

from riskloom.functions.aggregates import fraud_share
from riskloom.functions.parsing import marker_to_null
from riskloom.functions.values import finite_or_default, quoted
from riskloom.operators.cleaning import TYPED_COLUMNS, add_event_date
from riskloom.operators.reshape import pad_groups, stack
from riskloom.schema import MEASURES

_MONITORED_COLUMNS = (
    "user_id",
    "device_id",
    "amount",
    "country",
    "typing_speed",
    "nav_speed",
    "geo_distance_km",
    "is_fraud",
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        F.count("*").alias("total_records"), lit(len(df.columns)).alias("total_columns")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its `present` and `missing` (null or NaN) counts."""
    counts_df = df.selectExpr(
        "count(*) AS rows", f"{_missing_counts_sql(df)} AS missing"
    )
    names, types = (lit(list(values)) for values in zip(*df.dtypes))
    profile_df = counts_df.select("rows", inline(arrays_zip(names, types, "missing")))
    return profile_df.toDF("rows", "column_name", "data_type", "missing").selectExpr(
        "column_name", "data_type", "rows - missing AS present", "missing"
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Return the missing value count of each column that has any."""
    return column_profile(df).filter("missing > 0").select("column_name", "missing")


def columns_with_missing_values(df: DataFrame) -> Column:
    """Return an aggregate expression for the array of column names in `df` that have missing values."""
    names_or_null = zip_with(
        lit(df.columns),
        expr(_missing_counts_sql(df)),
        lambda name, count: when(count > 0, name),
    )
    return array_compact(names_or_null).alias("columns_with_missing_values")


def missing_totals(df: DataFrame) -> DataFrame:
    """Return a single row with the total missing value count and the number of affected columns."""
    return df.agg(*_missing_total_aggs(df))


def duplicate_transactions(df: DataFrame) -> DataFrame:
    """Return a single row with the number of cleaned payments that duplicate an earlier transaction ID."""
    return df.agg(_duplicate_count_agg())


def count_distinct_entities(df: DataFrame) -> DataFrame:
    """Return a single row with exact distinct counts of users and devices."""
    return df.agg(*_distinct_entity_aggs())


def fraud_rate(df: DataFrame) -> DataFrame:
    """Return a single row with the fraud rate among labelled payments."""
    return df.agg(fraud_share().alias("fraud_rate"))


def quality_summary(df: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Compute the single-row quality metrics for cleaned payments, plus the aggregates in `more`, in one pass."""
    return df.agg(
        F.count("*").alias("total_records"),
        *_missing_total_aggs(df),
        _duplicate_count_agg(),
        *_distinct_entity_aggs(),
        fraud_share().alias("fraud_rate"),
        *more,
    )


def cell_status_counts(raw_df: DataFrame, parse_errors_df: DataFrame) -> DataFrame:
    """Count the missing, unparseable and parseable raw string values in each typed column."""
    cells_df = raw_df.unpivot([], list(TYPED_COLUMNS), "column_name", "text")
    present_count = F.count(marker_to_null("text"))
    error_count = F.count("original_text")
    combined_df = stack(cells_df.withColumn("is_cell", lit(True)), parse_errors_df)
    return (
        pad_groups(combined_df, "column_name", TYPED_COLUMNS)
        .groupBy("column_name")
        .agg(
            (F.count("is_cell") - present_count).alias("missing"),
            error_count.alias("unreadable"),
            (present_count - error_count).alias("readable"),
        )
    )


def daily_quality(
    payments_df: DataFrame, monitored_cols: Sequence[str] = _MONITORED_COLUMNS
) -> DataFrame:
    """Count missing values and duplicate transaction IDs per event date, including the null date.

    A row is a duplicate if its ID arrived earlier, on any date. To avoid a join, duplicates are counted as
    the day's rows with an ID minus the IDs first seen on that day.
    """
    dated_df = add_event_date(payments_df)
    value_exprs = {
        name: finite_or_default(name) if name in MEASURES else col(name)
        for name in monitored_cols
    }
    missing_aggs = {
        f"missing_{name}": count_if(value.isNull())
        for name, value in value_exprs.items()
    }
    count_aggs = {
        "row_count": F.count("*"),
        **missing_aggs,
        "repeated_ids": F.count("transaction_id"),
    }
    daily_df = dated_df.groupBy("event_date").agg(
        *[agg.alias(name) for name, agg in count_aggs.items()]
    )
    first_arrivals_df = (
        dated_df.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(min_by("event_date", "seq").alias("event_date"))
        .selectExpr("event_date", "-1L AS repeated_ids")
    )
    return (
        stack(daily_df, first_arrivals_df)
        .groupBy("event_date")
        .agg(*[F.sum(name).alias(name) for name in count_aggs])
    )


def _missing_counts_sql(df: DataFrame) -> str:
    """Return SQL for an array of missing value counts, one per column."""
    conditions = [
        f"{quoted(name)} IS NULL"
        + (f" OR isnan({quoted(name)})" if data_type in ("float", "double") else "")
        for name, data_type in df.dtypes
    ]
    return f"array({', '.join(f'count_if({condition})' for condition in conditions)})"


def _missing_total_aggs(df: DataFrame) -> list[Column]:
    counts_sql = _missing_counts_sql(df)
    return [
        expr(
            f"aggregate({counts_sql}, 0L, (so_far, cells) -> so_far + cells) AS missing_values"
        ),
        expr(f"bigint(size(array_remove({counts_sql}, 0L))) AS missing_columns"),
    ]


def _duplicate_count_agg() -> Column:
    return expr(
        "count(transaction_id) - count(DISTINCT transaction_id) AS duplicate_transactions"
    )


def _distinct_entity_aggs() -> list[Column]:
    return [
        expr("count(DISTINCT user_id) AS unique_users"),
        expr("count(DISTINCT device_id) AS unique_devices"),
    ]
