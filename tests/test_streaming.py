"""Test that each streaming job matches its batch result despite failures before and after a write."""

import math
from collections import defaultdict
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.operators.arrival_windows import build_arrival_entries
from riskloom.plans.scoring import score_and_flag_payments
from riskloom.queries.tables import RUN_TIME
from riskloom.schema import PAYMENT_COLUMNS, SCORE_LOG_COLUMNS, VERDICT_COLUMNS, to_ddl
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.workspace import stage
from riskloom.streaming.alerts import track_alert_outcomes, score_live
from riskloom.streaming.core import watch_parquet
from riskloom.streaming.features import track_new_devices, track_velocity
from riskloom.streaming.ingest import drop_resent_payments, ingest_csv_folder
from riskloom.streaming.totals import track_alert_rates, track_hourly_volume
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import (
    DAY,
    START,
    THIRD_PAYMENT_MODEL,
    make_df,
    make_edge_case_payments,
    payment,
    write_parquet,
)
from tests.stopping import stop_after_writing, stop_before_writing

PAYMENTS = make_edge_case_payments(150)


def run_with_restarts(start_stream, batch_writers, table="out"):
    """Process three input batches, failing the stream after it writes the first and before it writes the second."""
    for write_batch, inject_failure in zip(
        batch_writers, (stop_after_writing, stop_before_writing)
    ):
        write_batch()
        with inject_failure(table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            start_stream().finish()
    batch_writers[2]()
    return start_stream().finish()


@pytest.fixture
def run_on_payments(spark, tmp_path):
    batches = (PAYMENTS[:60], PAYMENTS[60:65], PAYMENTS[65:])
    batch_writers = [
        partial(write_parquet, tmp_path / "in" / f"{i}.parquet", batch[::-1])
        for i, batch in enumerate(batches)
    ]
    read_stream = partial(watch_parquet, spark, str(tmp_path / "in"), PAYMENT_COLUMNS)

    def run_job(job, table="out"):
        return run_with_restarts(
            lambda: job(read_stream(), output=str(tmp_path / "out")),
            batch_writers,
            table,
        )

    return run_job


def test_deduplicates_resent_payments(run_on_payments):
    first_row_by_key = {}
    for row in PAYMENTS:
        first_row_by_key.setdefault(
            row["transaction_id"] or row["seq"], tuple(row.values())
        )
    assert_same_rows(run_on_payments(drop_resent_payments), first_row_by_key.values())


def test_new_devices_are_reported_once(run_on_payments):
    devices_by_user, expected = defaultdict(set), []
    for row in PAYMENTS:
        user_id = row["user_id"]
        device_id = row["device_id"]
        if (
            None not in (user_id, device_id)
            and device_id not in devices_by_user[user_id]
        ):
            devices_by_user[user_id].add(device_id)
            expected.append(
                (
                    user_id,
                    device_id,
                    row["seq"],
                    row["event_time"],
                    len(devices_by_user[user_id]),
                )
            )
    assert_same_rows(run_on_payments(track_new_devices), expected)


def test_velocity_features_exclude_later_arrivals(run_on_payments, whole_or_sliced):
    velocity_df = run_on_payments(partial(track_velocity, run_time=RUN_TIME))
    assert_same_rows(
        velocity_df.select("seq", "seen_1h", "seen_24h", "seen_avg_amount_30d"),
        brute_force.compute_arrival_windows(PAYMENTS),
    )


def test_hourly_volume_includes_late_rows_and_counts_distinct_users(run_on_payments):
    rows_by_hour = defaultdict(list)
    for row in brute_force.filled(row for row in PAYMENTS if row["event_time"]):
        rows_by_hour[
            row["event_time"].replace(minute=0, second=0, microsecond=0)
        ].append(row)
    expected = [
        (
            hour,
            len(rows),
            sum(row["is_fraud"] == 1 for row in rows),
            len({row["user_id"] for row in rows} - {None}),
            math.fsum(row["amount"] for row in rows),
        )
        for hour, rows in rows_by_hour.items()
    ]
    assert_same_rows(run_on_payments(track_hourly_volume), expected)


def test_late_payments_raise_and_retract_live_alerts(spark, run_on_payments):
    alerts_df = run_on_payments(
        partial(score_live, model=THIRD_PAYMENT_MODEL, run_time=RUN_TIME),
        table="alerts",
    )

    def compute_batch_alerts(payments):
        scored_df = score_and_flag_payments(
            make_df(spark, payments), THIRD_PAYMENT_MODEL, RUN_TIME
        )
        return (
            scored_df.filter("selected_flag = 1").select(*alerts_df.columns).collect()
        )

    assert_same_rows(alerts_df, compute_batch_alerts(PAYMENTS))
    assert {row.seq for row in compute_batch_alerts(PAYMENTS[:60])} - {
        row.seq for row in alerts_df.collect()
    }


def test_alert_rates_deduplicate_scores_across_batches(spark, tmp_path):
    true_positive = (1, START, 0.85, None, 1)
    false_negative = (2, START, 0.1, None, 1)
    next_day = (3, START + DAY, 0.9, None, None)
    batches = (
        [next_day, true_positive, true_positive],
        [true_positive, (4, START, math.nan, 0.9, 0)],
        [false_negative, next_day],
    )
    batch_writers = [
        partial(
            write_parquet,
            tmp_path / "in" / f"{i}.parquet",
            batch,
            to_ddl(SCORE_LOG_COLUMNS),
        )
        for i, batch in enumerate(batches)
    ]

    def start_stream():
        return track_alert_rates(
            watch_parquet(spark, str(tmp_path / "in"), SCORE_LOG_COLUMNS),
            str(tmp_path / "out"),
        )

    assert_same_rows(
        run_with_restarts(start_stream, batch_writers),
        [(START.date(), 2, 1, 0, 0, 1, 1), ((START + DAY).date(), 1, 1, 0, 0, 0, 0)],
    )


def test_alert_outcomes_are_independent_of_stream_arrival_order(spark, tmp_path):
    schemas = {
        "payments": PAYMENT_COLUMNS,
        "scores": SCORE_LOG_COLUMNS,
        "verdicts": VERDICT_COLUMNS,
    }

    def make_score(seq, model_score=0.9):
        return seq, START, model_score, None, None

    def write_batch(batch_id, payments, scores, verdicts):
        for name, rows in zip(schemas, (payments, scores, verdicts)):
            write_parquet(
                tmp_path / name / f"{batch_id}.parquet", rows, to_ddl(schemas[name])
            )

    def start_stream():
        streams = [
            watch_parquet(spark, str(tmp_path / name), schema)
            for name, schema in schemas.items()
        ]
        return track_alert_outcomes(*streams, str(tmp_path / "out"))

    batch_writers = [
        partial(
            write_batch,
            0,
            [payment(1), payment(3, transaction_id=None)],
            [make_score(1), make_score(2)],
            [(1, "t2", START + DAY, 0, None)],
        ),
        partial(
            write_batch,
            1,
            [payment(2), payment(4), payment(5)],
            [make_score(1), make_score(4, 0.2), make_score(9)],
            [(2, None, START, 1, None)],
        ),
        partial(
            write_batch,
            2,
            [payment(6, transaction_id="t2")],
            [make_score(3), make_score(6), make_score(5, math.inf)],
            [(3, "t1", None, 1, None), (4, "t2", START, 1, None)],
        ),
    ]
    expected = [
        (1, "confirmed", None),
        (2, "cleared", START + DAY),
        (3, "open", None),
        (6, "cleared", START + DAY),
    ]
    assert_same_rows(
        run_with_restarts(start_stream, batch_writers, "outcomes").select(
            "seq", "outcome", "decided_at"
        ),
        expected,
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    # Synthetic CSV exports, one of which contains a malformed line.
    files = {
        "a.csv": "amount,user_id\n1,5\n1,5\n2,6,surplus\n",
        "b.csv": "",
        "c.csv": "user_id\nunknown\n",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "d.csv.tmp").write_text("amount\n9\n")
    batch_writers = [
        partial((tmp_path / "in" / name).write_text, text)
        for name, text in files.items()
    ]

    start_stream = partial(
        ingest_csv_folder, spark, str(tmp_path / "in"), str(tmp_path / "out"), RUN_TIME
    )
    payments_df = run_with_restarts(start_stream, batch_writers, "payments").select(
        "file_name", "amount", "user_id", "event_time"
    )

    assert_same_rows(
        payments_df,
        [
            ("a.csv", 1.0, 5, RUN_TIME),
            ("a.csv", 1.0, 5, RUN_TIME),
            ("c.csv", 0.0, None, RUN_TIME),
        ],
    )
    assert_same_rows(
        BatchTable(spark, str(tmp_path / "out" / "surplus_lines")).read(),
        [("a.csv", "2,6,surplus")],
    )


def test_csv_files_with_special_characters_in_names_are_ingested_exactly_once(
    spark, tmp_path
):
    file_names = (
        "plain.csv",
        "copy [1] {a}*?.csv",
        "100%+.csv",
        "_late.csv",
        ".late.csv",
    )
    (tmp_path / "in").mkdir()
    for name in file_names:
        (tmp_path / "in" / name).write_text("amount\n1\n")
    for _ in range(2):
        payments_df = ingest_csv_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), RUN_TIME
        ).finish()
        assert_same_rows(
            payments_df.select("file_name"), [(name,) for name in file_names]
        )


def test_glob_characters_in_parquet_file_name_do_not_duplicate_rows(spark, tmp_path):
    for seq, name in enumerate(("plain", "copy [1]", "other")):
        write_parquet(
            tmp_path / "in" / f"{name}.parquet", [payment(seq, transaction_id=None)]
        )

    def run_job(job, output_name, **options):
        stream = watch_parquet(spark, str(tmp_path / "in"), PAYMENT_COLUMNS)
        return job(stream, output=str(tmp_path / output_name), **options).finish()

    assert run_job(drop_resent_payments, "unique").count() == 3
    assert_same_rows(
        run_job(track_hourly_volume, "volume").select("row_count", "unique_users"),
        [(1, 1)] * 3,
    )
    assert_same_rows(
        run_job(track_velocity, "velocity", run_time=RUN_TIME).select("seen_24h"),
        [(1,), (2,), (3,)],
    )
    assert_same_rows(
        run_job(
            score_live, "alerts", model=THIRD_PAYMENT_MODEL, run_time=RUN_TIME
        ).select("seq"),
        [(2,)],
    )


def test_in_order_arrivals_do_not_fan_out(spark):
    assert (
        build_arrival_entries(make_df(spark, map(payment, range(100)))).count() == 100
    )


def test_higher_score_and_verdict_in_same_batch_produce_one_outcome(spark, tmp_path):
    schemas = {
        "payments": PAYMENT_COLUMNS,
        "scores": SCORE_LOG_COLUMNS,
        "verdicts": VERDICT_COLUMNS,
    }
    batches = [
        ([payment(1)], [(1, START, 0.9, None, None)], []),
        ([], [(1, START, 0.95, None, None)], [(1, "t1", START, 1, None)]),
    ]
    for batch_id, batch in enumerate(batches):
        for name, rows in zip(schemas, batch):
            write_parquet(
                tmp_path / name / f"{batch_id}.parquet", rows, to_ddl(schemas[name])
            )
        streams = [
            watch_parquet(spark, str(tmp_path / name), schema)
            for name, schema in schemas.items()
        ]
        job = track_alert_outcomes(*streams, str(tmp_path / "out"))
        job.finish()
    for rows in (job.table.read(), job.table.read_batch(1)):
        assert_same_rows(rows, [(1, "t1", 0.95, "confirmed", START)])


def test_read_matching_returns_latest_row_versions(spark, tmp_path, whole_or_sliced):
    schema = "seq bigint, transaction_id string, outcome string"
    table = BatchTable(spark, str(tmp_path / "table"), ["seq"], schema)
    table.write(
        0,
        make_df(
            spark,
            [(1, "a", "open"), (2, "a", "open"), (3, "b", "open"), (4, None, "open")],
            schema,
        ),
    )
    table.compact()
    table.write(1, make_df(spark, [(1, "a", "cleared"), (3, "b", "cleared")], schema))
    table.write(2, make_df(spark, [(1, "a", "confirmed")], schema))
    lookup_keys = stage(make_df(spark, [("a",), ("unknown",)], "transaction_id string"))
    assert_same_rows(
        table.read_matching(lookup_keys, spread_by="seq"),
        [(1, "a", "confirmed"), (2, "a", "open")],
    )


def test_hidden_parquet_file_is_logged_and_ingested_after_rename(
    spark, tmp_path, caplog
):
    def run_job():
        stream = watch_parquet(spark, str(tmp_path / "in"), PAYMENT_COLUMNS)
        return (
            drop_resent_payments(stream, str(tmp_path / "out")).finish().select("seq")
        )

    write_parquet(tmp_path / "in" / "_late.parquet", [payment(1)])
    assert run_job().collect() == [] and "not read until renamed" in caplog.text
    (tmp_path / "in" / "_late.parquet").rename(tmp_path / "in" / "late.parquet")
    assert_same_rows(run_job(), [(1,)])
