"""Clean raw payments and conform them to the expected schema."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import NumericType

from riskloom.functions.parsing import (
    marker_to_null,
    parse_integer,
    parse_label,
    parse_number,
    parse_time,
    parse_time_as,
)
from riskloom.functions.times import format_utc, date_of, timestamp_lit, to_utc_ntz
from riskloom.functions.values import column, finite_or_default
from riskloom.schema import ENTITY_IDS, MEASURES, RECORD_COLUMNS, REQUIRED_COLUMNS

log = logging.getLogger(__name__)

# Placeholder for a missing transaction id, so that every exported alert has one.
MISSING_ID = "nan"
# Records how `event_time` was obtained: 'standard' (default parsing), 'declared' (a custom format) or 'filled'
# (defaulted to the run time).
TIME_SOURCE = "_time_source"

_MAX_LOGGED_FILES = 20
_PARSERS = {
    "event_time": parse_time,
    **dict.fromkeys(ENTITY_IDS, parse_integer),
    **dict.fromkeys(MEASURES, parse_number),
    "is_fraud": parse_label,
}
# Non-string payment columns, whose values can fail to parse.
TYPED_COLUMNS = tuple(_PARSERS)


def get_default_text(name: str, run_time: datetime) -> str:
    """Return the default value of a missing required column, as a string."""
    return format_utc(run_time) if name == "event_time" else "0"


def absent_columns(df: DataFrame) -> list[str]:
    """Return the required columns that are missing from `df`."""
    existing_cols = set(df.columns)
    return [name for name in REQUIRED_COLUMNS if name not in existing_cols]


def conform_schema(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add each missing required column, defaulting to 0 or the run time, and log a warning. Extra columns are kept.

    The warning matters: defaulting missing speed columns to 0 adds four points to every rule score.
    """
    defaults = {name: get_default_text(name, run_time) for name in absent_columns(df)}
    for name, value in defaults.items():
        log.warning("Required column %s is absent; filling it with %s", name, value)
    return df.withColumns(
        {
            name: lit(value).cast(REQUIRED_COLUMNS[name])
            for name, value in defaults.items()
        }
    )


def parse_event_time(
    df: DataFrame, fill_value: datetime | None = None, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Convert `event_time` to a UTC `timestamp_ntz`, replacing missing and unparseable values with `fill_value`.

    Strings are parsed as ISO 8601, falling back to the first matching Spark datetime pattern in `time_formats`.
    """
    dtype = dict(df.dtypes)["event_time"]
    if dtype == "string":
        event_time = _parse_time_with_formats(time_formats)
    elif dtype == "timestamp":
        event_time = to_utc_ntz("event_time")
    else:
        event_time = col("event_time").cast("timestamp_ntz")
    return df.withColumn(
        "event_time",
        (
            event_time
            if fill_value is None
            else coalesce(event_time, timestamp_lit(fill_value))
        ),
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURES, fill_value: float | None = 0.0
) -> DataFrame:
    """Cast the columns to double, replacing missing, unparseable and non-finite values with `fill_value`."""
    dtypes = dict(df.dtypes)
    numeric_exprs = {
        name: (
            parse_number(name)
            if dtypes[name] == "string"
            else column(name).cast("double")
        )
        for name in columns
    }
    return df.withColumns(
        {
            name: finite_or_default(expr, fill_value)
            for name, expr in numeric_exprs.items()
        }
    )


def cast_id_and_label(df: DataFrame) -> DataFrame:
    """Cast the transaction id to a non-null string and the label to an integer. A missing label stays null."""
    transaction_id = coalesce(col("transaction_id").cast("string"), lit(MISSING_ID))
    return df.withColumns(
        {"transaction_id": transaction_id, "is_fraud": _cast_label(df)}
    )


def clean_payments(df: DataFrame, run_time: datetime) -> DataFrame:
    """Prepare payments for scoring: add missing required columns and fill null times, measures and transaction ids."""
    return cast_id_and_label(
        coerce_numeric(parse_event_time(conform_schema(df, run_time), run_time))
    )


def add_event_date(df: DataFrame) -> DataFrame:
    """Add `event_date`, the column used to partition stored payments and prune their files."""
    return df.withColumn("event_date", date_of("event_time"))


def clean_for_profiling(df: DataFrame) -> DataFrame:
    """Cast the event time, amount and label. Only the amount is filled, so other nulls show up in the profile."""
    missing_cols = [
        name for name in ("event_time", "amount", "is_fraud") if name not in df.columns
    ]
    if missing_cols:
        raise ValueError(f"Profiling needs the columns {', '.join(missing_cols)}")
    return coerce_numeric(parse_event_time(df), ["amount"]).withColumn(
        "is_fraud", _cast_label(df)
    )


def parse_cells(raw_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the payment columns of an all-string DataFrame. Missing and unparseable values become null."""
    payment_cols = [name for name in raw_df.columns if name in RECORD_COLUMNS]
    parsers = {
        **_PARSERS,
        "event_time": lambda _: _parse_time_with_formats(time_formats),
    }
    return raw_df.withColumns(
        {name: parsers.get(name, marker_to_null)(name) for name in payment_cols}
    )


def clean_with_time_source(
    df: DataFrame,
    run_time: datetime,
    time_formats: Sequence[str] = (),
    from_cells: bool = False,
) -> DataFrame:
    """Apply `clean_payments` to typed or all-string payments that have an `event_time`, and add `TIME_SOURCE`."""
    time_source = lit("standard")
    if time_formats and dict(df.dtypes)["event_time"] == "string":
        time_source = when(parse_time("event_time").isNull(), "declared").otherwise(
            time_source
        )
    tagged_df = df.withColumn(TIME_SOURCE, time_source)
    parsed_df = (
        parse_cells(tagged_df, time_formats)
        if from_cells
        else parse_event_time(tagged_df, time_formats=time_formats)
    )
    time_source = when(col("event_time").isNull(), "filled").otherwise(col(TIME_SOURCE))
    return clean_payments(parsed_df.withColumn(TIME_SOURCE, time_source), run_time)


def warn_missing_columns(
    missing_by_file: Mapping[str, Sequence[str]], run_time: datetime
) -> None:
    """Log one warning for each required column that is missing from at least one file."""
    for name in REQUIRED_COLUMNS:
        if files := sorted(
            file
            for file, missing_cols in missing_by_file.items()
            if name in missing_cols
        ):
            file_names = ", ".join(
                unquote(file.rpartition("/")[2]) for file in files[:_MAX_LOGGED_FILES]
            )
            message = "Required column %s is absent from %d file(s), such as %s; its fill is %s"
            log.warning(
                message, name, len(files), file_names, get_default_text(name, run_time)
            )


def unreadable_cells(raw_df: DataFrame) -> DataFrame:
    """Return `seq`, `column_name` and `original_text` for each non-missing value that fails to parse."""
    invalid_exprs = [
        when(parse(name).isNull(), marker_to_null(name)).alias(name)
        for name, parse in _PARSERS.items()
    ]
    unpivoted_df = raw_df.select("seq", *invalid_exprs).unpivot(
        "seq", list(TYPED_COLUMNS), "column_name", "original_text"
    )
    return unpivoted_df.filter("original_text IS NOT NULL")


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns that are not in `exclude`."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def select_numeric(df: DataFrame, exclude: Sequence[str] = ENTITY_IDS) -> DataFrame:
    """Select the numeric columns. Id columns are excluded by default because their magnitude is meaningless."""
    return df.select(*map(column, get_numeric_columns(df, exclude)))


def _parse_time_with_formats(time_formats: Sequence[str]) -> Column:
    patterns = [time_formats] if isinstance(time_formats, str) else time_formats
    return coalesce(
        parse_time("event_time"),
        *[parse_time_as("event_time", pattern) for pattern in patterns],
    )


def _cast_label(df: DataFrame) -> Column:
    return (
        parse_label("is_fraud")
        if dict(df.dtypes)["is_fraud"] == "string"
        else col("is_fraud").try_cast("int")
    )
