"""Score payments for fraud risk, raise alerts and report on both."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.scoring import load_model
from riskloom.operators.alerts import summarize_alerts
from riskloom.plans.backfill import backfill_days
from riskloom.plans.corrections import AlertBook, PaymentStore
from riskloom.plans.exports import export_alerts_from_log
from riskloom.plans.incremental import score_load
from riskloom.plans.intake import consolidate, summarize_daily_intake
from riskloom.plans.profiling import (
    Profile,
    profile_alert_files,
    profile_csv_extra_columns,
    profile_csv_files,
)
from riskloom.plans.scoring import run_scoring
from riskloom.plans.training import run_training, run_tuning, run_walk_forward
from riskloom.queries.catalog import all_queries
from riskloom.schema import (
    ALERT_THRESHOLD,
    PAYMENT_COLUMNS,
    SCORE_LOG_COLUMNS,
    VERDICT_COLUMNS,
)
from riskloom.session import build_session
from riskloom.sources.csv_files import CsvFiles
from riskloom.sources.sinks import write_table
from riskloom.sources.transactions import read_parquet
from riskloom.sources.workspace import staging_scope
from riskloom.streaming.alerts import track_alert_outcomes, score_live
from riskloom.streaming.core import watch_parquet
from riskloom.streaming.features import track_new_devices, track_velocity
from riskloom.streaming.ingest import drop_resent_payments, ingest_csv_folder
from riskloom.streaming.totals import track_alert_rates, track_hourly_volume

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

# Argument definitions shared by all subcommands.
_ARGUMENTS = {
    "input": {"help": "file, glob or folder to read"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--output": {"required": True, "help": "folder for the results"},
    "--model": {
        "required": True,
        "help": "table of boosted trees, or saved Spark ML pipeline",
    },
    "--score-log": {"required": True, "help": "Parquet log of an outside scorer"},
    "--verdicts": {
        "required": True,
        "help": "folder in which Parquet files of verdicts arrive",
    },
    "--threshold": {
        "type": float,
        "default": ALERT_THRESHOLD,
        "help": "lowest alerting score (default: %(default)s)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time for payments without one (default: now)",
    },
    "--time-format": {
        "action": "append",
        "default": [],
        "help": "pattern of non-ISO times, such as dd/MM/yyyy",
    },
    "--numeric": {
        "action": "append",
        "default": [],
        "help": "extra column to read as numbers in any case",
    },
    "--load-id": {
        "required": True,
        "help": "name of the load; a load is taken only once",
    },
    "--first-day": {"type": date.fromisoformat, "required": True},
    "--last-day": {"type": date.fromisoformat, "required": True},
    "--test-from": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "start of the held-out period",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up, then stop)"
    },
}
_SCORING_ARGS = ("input", "--model", "--output", "--threshold", "--run-time")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with staging_scope(spark):
            options.run(spark, options)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, run_time=datetime.now(UTC))
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = handler, arguments
        return handler

    return register


def _show_table(title: str, table: DataFrame, vertical: bool = False) -> None:
    print(title)
    table.show(truncate=60, vertical=vertical)


def _show_profile(profile: Profile) -> None:
    _show_table("First records", profile.first_records)
    for name, table in profile.sections.items():
        _show_table(name, table)


def _read_payment_stream(spark: SparkSession, options: Options) -> DataFrame:
    return watch_parquet(spark, options.input, PAYMENT_COLUMNS)


def _open_alert_store(spark: SparkSession, options: Options) -> AlertBook:
    model = load_model(spark, options.model)
    return AlertBook(
        spark,
        f"{options.output}/alert_book",
        model,
        options.run_time,
        options.threshold,
    )


def _open_payment_store(spark: SparkSession, options: Options) -> PaymentStore:
    return PaymentStore(spark, f"{options.output}/payments")


@_register_command("score", *_SCORING_ARGS, "--time-format")
def _score(spark: SparkSession, options: Options) -> None:
    """Score Parquet or CSV payments, and write the alerts and a report."""
    paths = options.input, options.model, options.output
    result = run_scoring(
        spark,
        *paths,
        options.run_time,
        options.threshold,
        time_formats=options.time_format,
    )
    for name, table in result.report.items():
        _show_table(name, table, vertical=name == "summary")


@_register_command("profile", "input", "--output", "--time-format")
def _profile(spark: SparkSession, options: Options) -> None:
    """Profile raw CSV payments."""
    _show_profile(
        profile_csv_files(spark, options.input, options.output, options.time_format)
    )


@_register_command("profile-extras", "input", "--output", "--numeric", "--time-format")
def _profile_extra_columns(spark: SparkSession, options: Options) -> None:
    """Infer types for and profile the CSV columns that are not in the payment schema."""
    sections = profile_csv_extra_columns(
        spark, options.input, options.output, options.numeric, options.time_format
    )
    for name, table in sections.items():
        _show_table(name, table)


@_register_command("profile-alerts", "input", "--output")
def _profile_alerts(spark: SparkSession, options: Options) -> None:
    """Profile the alert files of a scoring run."""
    _show_profile(profile_alert_files(spark, options.input, options.output))


@_register_command("check-columns", "input", "--run-time")
def _check_columns(spark: SparkSession, options: Options) -> None:
    """List the required columns that are missing from CSV files."""
    files = CsvFiles.open(spark, options.input)
    files.warn_of_absent_columns(options.run_time)
    _show_table("Absent columns", files.absent_columns(options.run_time))


@_register_command("consolidate", "input", "--output", "--run-time", "--time-format")
def _consolidate(spark: SparkSession, options: Options) -> None:
    """Clean a folder of Parquet and CSV payments and write one table partitioned by day."""
    written = consolidate(
        spark, options.input, options.output, options.run_time, options.time_format
    )
    _show_table("Written", summarize_daily_intake(written))


@_register_command("export-alerts", "input", "--score-log", "--output", "--threshold")
def _export_alerts(spark: SparkSession, options: Options) -> None:
    """Export the payments flagged by an external scorer."""
    payments = read_parquet(spark, options.input)
    score_log = read_parquet(spark, options.score_log)
    export_alerts_from_log(
        payments, score_log, f"{options.output}/alerts", options.threshold
    )


@_register_command("score-load", *_SCORING_ARGS, "--load-id")
def _score_load(spark: SparkSession, options: Options) -> None:
    """Add an incremental load of payments to a scored table and update the affected rows."""
    payments = read_parquet(spark, options.input)
    model = load_model(spark, options.model)
    score_load(
        payments,
        options.load_id,
        model,
        options.output,
        options.run_time,
        options.threshold,
    )


@_register_command("backfill", *_SCORING_ARGS, "--first-day", "--last-day")
def _backfill(spark: SparkSession, options: Options) -> None:
    """Rescore a date range in a scored table partitioned by day."""
    payments = read_parquet(spark, options.input)
    model = load_model(spark, options.model)
    date_range = options.first_day, options.last_day
    rescored = backfill_days(
        payments,
        model,
        options.output,
        *date_range,
        options.run_time,
        options.threshold,
    )
    _show_table("Alerts in those days", summarize_alerts(rescored))


@_register_command("create-store", *_SCORING_ARGS)
def _create_store(spark: SparkSession, options: Options) -> None:
    """Create a payment store and its alerts, so that corrections can be merged in later."""
    store = _open_payment_store(spark, options)
    store.load(read_parquet(spark, options.input))
    _open_alert_store(spark, options).build(store.read())


@_register_command("merge-payments", *_SCORING_ARGS)
def _merge_payments(spark: SparkSession, options: Options) -> None:
    """Upsert corrected and late-arriving payments into a store, and update its alerts."""
    updates = read_parquet(spark, options.input)
    _show_table(
        "Alert changes",
        _open_payment_store(spark, options).merge_delivery(
            updates, _open_alert_store(spark, options)
        ),
    )


@_register_command("merge-verdicts", "input", "--output")
def _merge_fraud_verdicts(spark: SparkSession, options: Options) -> None:
    """Merge late-arriving fraud verdicts into a store."""
    _open_payment_store(spark, options).merge_verdicts(
        read_parquet(spark, options.input)
    )


@_register_command(
    "train", "input", "--output", "--test-from", "--threshold", "--run-time"
)
def _train(spark: SparkSession, options: Options) -> None:
    """Train the fraud model, evaluate it on the latest period and save it."""
    payments = read_parquet(spark, options.input)
    run_training(
        payments,
        options.output,
        options.test_from,
        options.run_time,
        threshold=options.threshold,
    )


@_register_command("backtest", "input", "--output", "--run-time")
def _backtest(spark: SparkSession, options: Options) -> None:
    """Backtest monthly retraining on the last three months."""
    run_walk_forward(
        read_parquet(spark, options.input), options.output, options.run_time
    )


@_register_command("tune", "input", "--output", "--run-time")
def _tune(spark: SparkSession, options: Options) -> None:
    """Tune hyperparameters and save the best model."""
    _show_table(
        "Trials",
        run_tuning(
            read_parquet(spark, options.input), options.output, options.run_time
        ),
    )


@_register_command(
    "watch-csv", "input", "--output", "--run-time", "--every", "--time-format"
)
def _watch_csv(spark: SparkSession, options: Options) -> None:
    """Append each new CSV file in a landing folder to a table of cleaned payments."""
    paths = options.input, options.output
    ingest_csv_folder(
        spark,
        *paths,
        options.run_time,
        every=options.every,
        time_formats=options.time_format,
    ).finish()


@_register_command("watch-alerts", *_SCORING_ARGS, "--every")
def _watch_payments(spark: SparkSession, options: Options) -> None:
    """Maintain a live alert table from the Parquet files that arrive in a folder."""
    payments = _read_payment_stream(spark, options)
    model = load_model(spark, options.model)
    score_live(
        payments,
        model,
        options.output,
        options.run_time,
        options.threshold,
        options.every,
    ).finish()


@_register_command("watch-velocity", "input", "--output", "--run-time", "--every")
def _watch_velocity_features(spark: SparkSession, options: Options) -> None:
    """Append each incoming payment with its velocity features and mean amount as of arrival."""
    track_velocity(
        _read_payment_stream(spark, options),
        options.output,
        options.run_time,
        options.every,
    ).finish()


@_register_command("watch-devices", "input", "--output", "--every")
def _watch_new_devices(spark: SparkSession, options: Options) -> None:
    """Append each user's first use of a device."""
    track_new_devices(
        _read_payment_stream(spark, options), options.output, options.every
    ).finish()


@_register_command("watch-unique", "input", "--output", "--every")
def _watch_deduplicated(spark: SparkSession, options: Options) -> None:
    """Append incoming payments, dropping duplicate transactions."""
    drop_resent_payments(
        _read_payment_stream(spark, options), options.output, options.every
    ).finish()


@_register_command("watch-volume", "input", "--output", "--every")
def _watch_volume(spark: SparkSession, options: Options) -> None:
    """Maintain live hourly totals of payments, amounts and known fraud."""
    track_hourly_volume(
        _read_payment_stream(spark, options), options.output, options.every
    ).finish()


@_register_command("watch-scores", "input", "--output", "--threshold", "--every")
def _watch_scores(spark: SparkSession, options: Options) -> None:
    """Maintain live daily alert and confusion matrix counts from a streaming score log."""
    score_log = watch_parquet(spark, options.input, SCORE_LOG_COLUMNS)
    track_alert_rates(
        score_log, options.output, options.threshold, options.every
    ).finish()


@_register_command(
    "watch-outcomes",
    "input",
    "--score-log",
    "--verdicts",
    "--output",
    "--threshold",
    "--every",
)
def _watch_outcomes(spark: SparkSession, options: Options) -> None:
    """Track each logged alert until a verdict confirms or clears it."""
    payments = _read_payment_stream(spark, options)
    score_log = watch_parquet(spark, options.score_log, SCORE_LOG_COLUMNS)
    verdicts = watch_parquet(spark, options.verdicts, VERDICT_COLUMNS)
    track_alert_outcomes(
        payments, score_log, verdicts, options.output, options.threshold, options.every
    ).finish()


@_register_command("query", "name", "input", "--output")
def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a data folder, and write the result to a table named after the query."""
    result = all_queries()[options.name](spark, options.input)
    _show_table(options.name, write_table(result, f"{options.output}/{options.name}"))
