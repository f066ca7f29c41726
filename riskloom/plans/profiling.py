"""Profiling job: build the tables for an exploratory report on raw payments or exported alerts."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from riskloom.functions.aggregates import fraud_share
from riskloom.operators.breakdowns import class_balance, hourly_volume
from riskloom.operators.cleaning import (
    clean_for_profiling,
    get_numeric_columns,
    parse_cells,
)
from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.distributions import (
    box_stats,
    describe,
    histogram,
    log_histogram,
)
from riskloom.operators.features import add_calendar_features
from riskloom.operators.ordering import preview
from riskloom.operators.quality import column_profile, columns_with_missing_values
from riskloom.operators.reshape import stack
from riskloom.schema import ENTITY_IDS, MEASURES, RECORD_COLUMNS, RULE_SCORE
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import (
    EXTRA_FIELDS,
    POSITION,
    CsvFiles,
    extra_field,
    infer_numeric_extras,
)
from riskloom.sources.sinks import read_alerts, write_table, write_tables
from riskloom.sources.workspace import stage

ACTIVITY_COUNT_COLUMNS = ("velocity_1h", "velocity_24h", "unique_devices_30d")

# The sections of a profile, mapped to their key columns.
SECTION_KEYS = {
    "summary": (),
    "column_profile": ("column_name",),
    "describe_numeric": ("column_name",),
    "class_balance": ("is_fraud",),
    "hourly_volume": ("hour",),
    "amount_log_histogram": ("bin_no",),
    "box_stats_by_label": ("column_name", "is_fraud"),
    "velocity_histograms": ("feature", "bin_no"),
    "amount_ratio_box_stats": ("is_fraud",),
    "correlation_matrix": ("column_a", "column_b"),
    "feature_correlations": ("column_a", "column_b"),
}
# These sections describe input data quality, so they say little about alerts, which are already cleaned.
_INPUT_CHECK_SECTIONS = ("summary", "column_profile", "describe_numeric")
_CALENDAR_COLUMNS = ("hour", "dayofweek", "is_weekend")

SectionBuilders = dict[str, Callable[[], DataFrame]]


class Profile(NamedTuple):
    """The written sections of a profile, keyed by name, and the first records of its input."""

    sections: dict[str, DataFrame]
    first_records: DataFrame


def compute_correlations(payments: DataFrame) -> DataFrame:
    """Compute the correlation matrix of all numeric non-id columns, adding the calendar features if missing."""
    with_calendar = (
        payments if "hour" in payments.columns else add_calendar_features(payments)
    )
    return correlation_matrix(
        with_calendar, get_numeric_columns(with_calendar, exclude=("seq", *ENTITY_IDS))
    )


def get_section_builders(payments: DataFrame) -> SectionBuilders:
    """Return a builder for each section that the columns of `payments` support. Expects input cleaned for profiling."""
    payments = payments.drop("seq")

    def existing_columns(names: Sequence[str]) -> list[str]:
        return [name for name in names if name in payments.columns]

    builders = {
        "summary": lambda: _build_summary(payments),
        "column_profile": lambda: column_profile(payments),
        "describe_numeric": lambda: describe(payments, get_numeric_columns(payments)),
        "class_balance": lambda: class_balance(payments),
        "hourly_volume": lambda: hourly_volume(payments),
        "amount_log_histogram": lambda: log_histogram(payments),
        "box_stats_by_label": lambda: box_stats(payments, existing_columns(MEASURES)),
        (
            "feature_correlations"
            if existing_columns([RULE_SCORE])
            else "correlation_matrix"
        ): lambda: compute_correlations(payments),
    }
    if existing_columns(ACTIVITY_COUNT_COLUMNS):
        builders["velocity_histograms"] = lambda: histogram(
            payments, existing_columns(ACTIVITY_COUNT_COLUMNS)
        )
    if existing_columns(["amount_over_user_avg"]):
        builders["amount_ratio_box_stats"] = lambda: box_stats(
            payments, ["amount_over_user_avg"]
        ).drop("column_name")
    return builders


def stack_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all numeric statistics into one table: `section`, `item` (the row key), `statistic` and `stat_value`."""

    def unpivot_section(name: str, section: DataFrame) -> DataFrame:
        keys = SECTION_KEYS[name]
        item_expr = (
            f"concat_ws('|', {', '.join(f'string({key})' for key in keys)})"
            if keys
            else "'all'"
        )
        map_entries = ", ".join(
            f"'{statistic}', double({statistic})"
            for statistic in get_numeric_columns(section, keys)
        )
        explode_expr = f"explode(map({map_entries})) AS (statistic, stat_value)"
        return section.selectExpr(
            f"'{name}' AS section", f"{item_expr} AS item", explode_expr
        )

    return stack(
        *[unpivot_section(name, section) for name, section in sections.items()]
    )


def build_profile_report(payments: DataFrame) -> DataFrame:
    """Profile raw or scored payments and return the result in the `stack_sections` format, without writing it."""
    builders = get_section_builders(clean_for_profiling(payments))
    return stack_sections(run_concurrently(payments.sparkSession, builders))


def write_profile(
    payments: DataFrame,
    report_dir: str,
    first_records: DataFrame | None = None,
    skip_sections: Collection[str] = (),
) -> Profile:
    """Write one table per section, plus the first records, under `report_dir`, overwriting previous output.

    `first_records` is required if `payments` has no `seq` column.
    """
    preview_df = preview(payments) if first_records is None else first_records
    builders = get_section_builders(clean_for_profiling(payments))
    selected_builders = {
        name: builder for name, builder in builders.items() if name not in skip_sections
    }
    written = write_tables(
        payments.sparkSession,
        {**selected_builders, "first_records": lambda: preview_df},
        report_dir,
    )
    return Profile(
        {name: written[name] for name in selected_builders}, written["first_records"]
    )


def profile_csv_files(
    spark: SparkSession, path: str, report_dir: str, time_formats: Sequence[str] = ()
) -> Profile:
    """Profile the payment columns of raw CSV files. Optional columns missing from every file are omitted.

    Lines with too many fields are written to the `surplus_lines` table under `report_dir`.
    """
    files = CsvFiles.open(spark, path)
    records, malformed_lines = files.read(
        lambda raw_df: parse_cells(raw_df.drop(EXTRA_FIELDS), time_formats)
    )
    write_table(malformed_lines, f"{report_dir}/surplus_lines")
    available_cols = {*files.header_names(), "event_time", "amount", "is_fraud"}
    columns = [name for name in RECORD_COLUMNS if name in available_cols]
    first_records = preview(records, order=["file_name", POSITION]).select(*columns)
    return write_profile(records.select(*columns), report_dir, first_records)


def profile_csv_extra_columns(
    spark: SparkSession,
    path: str,
    report_dir: str,
    numeric: Collection[str] = (),
    time_formats: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Profile the CSV columns that are not part of the payment schema, and return the written sections.

    An extra column is numeric if it is listed in `numeric`, or if it has values and all of them are numbers.
    Precomputed features are used as is. The `column_profile` section reports each column's type. Lines with too
    many fields are quarantined in `surplus_lines`.
    """
    files = CsvFiles.open(spark, path)
    records, malformed_lines = files.read(
        lambda raw_df: parse_cells(raw_df, time_formats)
    )
    write_table(malformed_lines, f"{report_dir}/surplus_lines")
    numeric = {*numeric, *infer_numeric_extras(records)}
    # Header names can differ only by case or contain any character, so use safe aliases internally.
    extra_names = [
        name
        for name in files.header_names()
        if name and name not in (*RECORD_COLUMNS, *_CALENDAR_COLUMNS)
    ]
    aliases = {name: f"extra_{index}" for index, name in enumerate(extra_names)}
    typed_cols = [
        extra_field(name, "double" if name in numeric else "string").alias(
            aliases[name]
        )
        for name in extra_names
    ]
    payments = stage(clean_for_profiling(records.select(*RECORD_COLUMNS, *typed_cols)))

    def numeric_aliases(names: Sequence[str]) -> list[str]:
        return [aliases[name] for name in names if name in aliases and name in numeric]

    def filter_and_rename_extras(section: DataFrame, *keys: str) -> DataFrame:
        extra_rows = section.filter(
            " OR ".join(f"startswith({key}, 'extra_')" for key in keys)
        )
        return extra_rows.replace(
            {alias: name for name, alias in aliases.items()}, subset=list(keys)
        )

    builders = {
        "column_profile": lambda: filter_and_rename_extras(
            column_profile(payments), "column_name"
        )
    }
    if numeric_aliases(extra_names):
        builders["describe_numeric"] = lambda: filter_and_rename_extras(
            describe(payments, numeric_aliases(extra_names)), "column_name"
        )
        builders["correlation_matrix"] = lambda: filter_and_rename_extras(
            compute_correlations(payments), "column_a", "column_b"
        )
    if count_cols := numeric_aliases(ACTIVITY_COUNT_COLUMNS):
        builders["velocity_histograms"] = lambda: filter_and_rename_extras(
            histogram(payments, count_cols), "feature"
        )
    if ratio_cols := numeric_aliases(["amount_over_user_avg"]):
        builders["amount_ratio_box_stats"] = lambda: box_stats(
            payments, ratio_cols
        ).drop("column_name")
    return write_tables(spark, builders, report_dir)


def profile_alert_files(spark: SparkSession, path: str, report_dir: str) -> Profile:
    """Profile exported alerts. Derived columns are used as is, since alerts lack the history to recompute them."""
    alerts = stage(read_alerts(spark, path))
    return write_profile(
        alerts,
        report_dir,
        preview(alerts, order=["event_time", "transaction_id"]),
        _INPUT_CHECK_SECTIONS,
    )


def _build_summary(payments: DataFrame) -> DataFrame:
    return payments.agg(
        count("*").alias("total_records"),
        fraud_share().alias("fraud_rate"),
        columns_with_missing_values(payments),
    )
