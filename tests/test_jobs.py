"""End-to-end tests for the batch jobs, including reruns and interruptions. All CSV data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.cli import main
from riskloom.models.rescoring import rescore_batch
from riskloom.operators.cleaning import add_event_date
from riskloom.plans.backfill import backfill_days
from riskloom.plans.corrections import AlertBook, PaymentStore
from riskloom.plans.exports import export_in_time_order
from riskloom.plans.incremental import score_load
from riskloom.plans.intake import audit_coercion, consolidate, summarize_daily_intake
from riskloom.plans.profiling import (
    profile_csv_extra_columns,
    profile_csv_files,
    stack_sections,
)
from riskloom.plans.scoring import score_and_flag_payments, run_scoring
from riskloom.queries.tables import RUN_TIME, TABLE_COLUMNS
from riskloom.schema import (
    DERIVED_COLUMNS,
    PAYMENT_COLUMNS,
    RECORD_COLUMNS,
    VERDICT_COLUMNS,
    to_ddl,
)
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.sinks import read_alerts
from riskloom.sources.workspace import get_shared_folder
from tests.comparison import assert_same_rows
from tests.made_up import (
    DAY,
    HOUR,
    SMALL_MODEL,
    START,
    THIRD_PAYMENT_MODEL,
    make_df,
    make_edge_case_payments,
    payment,
    write_parquet,
)
from tests.stopping import Stopped, stop_before_writing

SCORED_COLUMNS = [*PAYMENT_COLUMNS, *DERIVED_COLUMNS]


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "third_payment")
    THIRD_PAYMENT_MODEL.save(spark, path)
    return path


def test_cli_score_does_not_require_labels_or_seq(spark, model_path, tmp_path, capsys):
    columns = {
        name: data_type
        for name, data_type in RECORD_COLUMNS.items()
        if name != "is_fraud"
    }
    write_parquet(
        tmp_path / "in" / "payments.parquet",
        [payment(seq) for seq in range(5)],
        to_ddl(columns),
    )

    arguments = [
        "score",
        str(tmp_path / "in"),
        "--model",
        model_path,
        "--output",
        str(tmp_path),
        "--run-time",
        "2024-02-01",
    ]
    assert main(arguments) == 0

    (alert,) = read_alerts(spark, str(tmp_path / "alerts")).collect()
    assert alert.transaction_id == "t2"
    assert list(alert.asDict()) == [*columns, "is_fraud", *DERIVED_COLUMNS]
    summary = spark.read.parquet(str(tmp_path / "report" / "summary")).first()
    assert (summary.total_records, summary.alerts, summary.roc_auc) == (5, 1, None)
    assert (summary.run_time, summary.input_path, summary.model_path) == (
        RUN_TIME,
        str(tmp_path / "in"),
        model_path,
    )
    assert "top_alerts" in capsys.readouterr().out


def test_cli_reports_missing_input(spark, model_path, tmp_path, capsys):
    assert (
        main(
            [
                "score",
                str(tmp_path / "missing"),
                "--model",
                model_path,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "Input not found" in capsys.readouterr().err


def test_cli_runs_query(spark, small_data, tmp_path):
    assert main(["query", "class_balance", small_data, "--output", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "class_balance")).count() == 2


def test_csv_records_with_same_timestamp_are_ordered_by_content(
    spark, model_path, tmp_path, whole_or_sliced
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'transaction_id,memo,tx_count_1d\nd,,0\nc," so, it is ",0\nx,y,z,surplus\n'
    )
    (tmp_path / "in" / "b.csv").write_text("transaction_id\n" + "e\n" * 9 + "a\na\n")

    run = run_scoring(
        spark,
        str(tmp_path / "in"),
        model_path,
        str(tmp_path),
        RUN_TIME,
        keep_scored=True,
    )

    assert_same_rows(
        run.scored.select("tx_count_1d", "transaction_id"),
        enumerate("aacd" + "e" * 9, start=1),
    )
    assert_same_rows(
        run.alerts.select("transaction_id", "memo"), [("c", " so, it is ")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "surplus_lines")),
        [("a.csv", "x,y,z,surplus")],
    )


def test_profiling_skips_optional_columns_missing_from_all_files(spark, tmp_path):
    lines = [f"2024-01-01,{i},{i % 2},{i if i else ''}" for i in range(8)]
    (tmp_path / "in.csv").write_text(
        "\n".join(["event_time,amount,is_fraud,nav_speed", *lines])
    )

    profile = profile_csv_files(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "reports")
    )

    report_names = {path.name for path in (tmp_path / "reports").iterdir()}
    assert report_names == {*profile.sections, "first_records", "surplus_lines"}
    assert_same_rows(profile.sections["summary"], [(8, 0.5, ["nav_speed"])])
    assert {
        row.column_name for row in profile.sections["box_stats_by_label"].collect()
    } == {"amount", "nav_speed"}
    assert [row.amount for row in profile.first_records.collect()] == [0, 1, 2, 3, 4]


def test_extra_columns_are_typed_and_profiled(spark, tmp_path):
    lines = [
        "amount,Amount,velocity_1h,km,memo,hour",
        "1,9,2,far,a,1",
        "2,6,4,5,7,1",
        "3,3,NA,7,,1",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))

    sections = profile_csv_extra_columns(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "reports"), numeric=["km"]
    )

    numeric_profiles = [
        ("Amount", "double", 3, 0),
        ("velocity_1h", "double", 2, 1),
        ("km", "double", 2, 1),
    ]
    assert_same_rows(
        sections["column_profile"], [*numeric_profiles, ("memo", "string", 2, 1)]
    )
    stats = {row[:3]: row.stat_value for row in stack_sections(sections).collect()}
    assert stats["describe_numeric", "km", "mean_value"] == 6
    assert stats["correlation_matrix", "amount|Amount", "correlation"] == pytest.approx(
        -1
    )
    assert stats["velocity_histograms", "velocity_1h|29", "row_count"] == 1
    assert ("correlation_matrix", "amount|amount", "correlation") not in stats


def test_scoring_applies_time_formats_warns_on_imputed_times_and_cleans_staging(
    spark, model_path, tmp_path, caplog
):
    times = ("03/01/2024", "2024-01-01", " 02/01/2024 ", "31/02/2024", "3/1/2024")
    (tmp_path / "in.csv").write_text("\n".join(["event_time", *times]))
    staged_before = set(Path(get_shared_folder(spark)).glob("stage-*"))

    run = run_scoring(
        spark,
        str(tmp_path / "in.csv"),
        model_path,
        str(tmp_path),
        RUN_TIME,
        time_formats=["dd/MM/yyyy"],
    )

    assert_same_rows(run.alerts.select("event_time"), [(START + 2 * DAY,)])
    assert "2 payment(s) have no readable time" in caplog.text
    assert set(Path(get_shared_folder(spark)).glob("stage-*")) == staged_before


def test_rescore_batch_does_not_read_old_batch_rows(spark, tmp_path):
    history = BatchTable(spark, str(tmp_path))
    for batch_no, seqs in enumerate((range(40), [5000], [5001])):
        history.write(batch_no, add_event_date(make_df(spark, map(payment, seqs))))
    rescore_batch(history, 1, SMALL_MODEL)
    for file in (tmp_path / "changes" / "batch_no=0").glob("*.parquet"):
        file.unlink()
    rescored_df = rescore_batch(history, 2, SMALL_MODEL)
    assert_same_rows(
        rescored_df.select("seq", "tx_count_1d", "velocity_24h"), [(5001, 42, 2)]
    )


def test_consolidate_rerun_overwrites_table(spark, tmp_path):
    write_parquet(tmp_path / "in" / "a.parquet", [payment(1), payment(30)])
    consolidate(spark, str(tmp_path / "in"), str(tmp_path), RUN_TIME)
    write_parquet(tmp_path / "in" / "a.parquet", [payment(1)])
    (tmp_path / "in" / "b.csv").write_text("amount\n5\n5\n")

    summary_df = summarize_daily_intake(
        consolidate(spark, str(tmp_path / "in"), str(tmp_path), RUN_TIME)
    )
    assert_same_rows(
        summary_df,
        [(START.date(), "parquet", 1, 1, 20.0), (RUN_TIME.date(), "csv", 2, 1, 10.0)],
    )


def test_consolidated_table_scores_match_raw_input_scores(spark, model_path, tmp_path):
    write_parquet(tmp_path / "in" / "a.parquet", [payment(1)])
    (tmp_path / "in" / "b.csv").write_text(
        "transaction_id,user_id,memo\nz,1,\ny,1,hello\nx,1,\n"
    )
    consolidate(spark, str(tmp_path / "in"), str(tmp_path), RUN_TIME)

    raw_run, table_run = (
        run_scoring(
            spark,
            str(tmp_path / name),
            model_path,
            str(tmp_path / f"from_{name}"),
            RUN_TIME,
            keep_scored=True,
        )
        for name in ("in", "payments")
    )

    assert_same_rows(
        table_run.scored.select(*SCORED_COLUMNS), raw_run.scored.select(*SCORED_COLUMNS)
    )
    assert_same_rows(
        table_run.alerts.select("transaction_id", "extra_fields"),
        [("y", '{"memo":"hello"}')],
    )


def test_audit_coercion_writes_unparseable_values(spark, tmp_path):
    raw_df = make_df(
        spark,
        [
            {
                "seq": 1,
                "amount": "17d",
                "is_fraud": "2",
                "user_id": "NA",
                "nav_speed": "0",
            }
        ],
        to_ddl(TABLE_COLUMNS["payments_text"]),
    )
    audit_coercion(raw_df, str(tmp_path / "unreadable"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unreadable")),
        [(1, "amount", "17d"), (1, "is_fraud", "2")],
    )


def test_export_file_name_order_matches_row_number_order(spark, tmp_path, sliced):
    export_in_time_order(
        make_df(spark, make_edge_case_payments(300)), str(tmp_path / "export"), RUN_TIME
    )
    files = sorted((tmp_path / "export").glob("*.parquet"))
    assert len(files) > 10
    assert [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, 301))


def test_incremental_loads_match_full_run_despite_interruptions_and_reruns(
    spark, tmp_path
):
    payments = make_edge_case_payments(150)
    loads = {"mon/1": payments[:70], "tue *": payments[70:71], "wed": payments[71:]}

    def run_load(load_id):
        return score_load(
            make_df(spark, loads[load_id]),
            load_id,
            SMALL_MODEL,
            str(tmp_path),
            RUN_TIME,
        )

    with stop_before_writing("payments"), pytest.raises(Stopped):
        run_load("wed")
    run_load("mon/1")
    with stop_before_writing("scored"), pytest.raises(Stopped):
        run_load("tue *")
    run_load("wed")
    run_load("tue *")

    assert_same_rows(
        run_load("mon/1").select(*SCORED_COLUMNS),
        score_and_flag_payments(make_df(spark, payments), SMALL_MODEL, RUN_TIME),
        tolerance=0,
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    payments = [
        payment(
            seq,
            event_time=START + seq * 12 * HOUR,
            amount=float(seq),
            device_id=seq % 70,
        )
        for seq in range(-80, 10)
    ]
    table_path = str(tmp_path / "scored")

    def run_backfill(rows, start_day, end_day):
        backfill_days(
            make_df(spark, rows),
            SMALL_MODEL,
            table_path,
            date(2024, 1, start_day),
            date(2024, 1, end_day),
            RUN_TIME,
        )

    run_backfill(payments, 1, 4)
    first_day_files = sorted(Path(table_path, "event_date=2024-01-01").iterdir())
    rows_without_jan_4 = [
        row for row in payments if row["event_time"].date() != date(2024, 1, 4)
    ]
    run_backfill(rows_without_jan_4, 3, 5)

    expected_df = score_and_flag_payments(
        make_df(spark, rows_without_jan_4), SMALL_MODEL, RUN_TIME
    ).filter("seq >= 0")
    assert_same_rows(
        spark.read.parquet(table_path).select(*SCORED_COLUMNS), expected_df, tolerance=0
    )
    assert (
        sorted(Path(table_path, "event_date=2024-01-01").iterdir()) == first_day_files
    )


class TestPaymentStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        store = PaymentStore(spark, str(tmp_path / "payments"))
        duplicate_and_null_id_rows = [
            payment(4, transaction_id="t1"),
            payment(5, transaction_id=None),
        ]
        store.load(
            make_df(
                spark, [payment(1), payment(2), payment(3), *duplicate_and_null_id_rows]
            )
        )
        return store

    def test_upsert_ignores_duplicate_and_stale_deliveries(self, spark, store):
        older_delivery = [
            payment(1, transaction_id="t1", amount=1.0),
            payment(2, transaction_id=None),
            payment(3, transaction_id="new"),
        ]
        newer_delivery = [payment(9, transaction_id="t1", amount=None)]
        for delivery in (older_delivery * 2, newer_delivery, older_delivery):
            store.merge_delivery(make_df(spark, delivery))

        unchanged_rows = [
            ("kept", 2, "t2", 20.0),
            ("kept", 3, "t3", 20.0),
            ("kept", 5, None, 20.0),
        ]
        upserted_rows = [
            ("updated", 9, "t1", None),
            ("inserted", 2, None, 20.0),
            ("inserted", 3, "new", 20.0),
        ]
        assert_same_rows(
            store.read().select("origin", "seq", "transaction_id", "amount"),
            unchanged_rows + upserted_rows,
        )

    def test_latest_verdict_is_applied_regardless_of_delivery_order(self, spark, store):
        first_delivery = [
            (1, "t1", START + DAY, 1, "takeover"),
            (2, "t2", None, 1, None),
            (3, "unknown", START, 1, None),
        ]
        second_delivery = [
            (4, "t1", START, 0, None),
            (5, "t2", None, 0, None),
            (6, "t3", START, None, None),
        ]
        for delivery in (first_delivery, second_delivery, first_delivery):
            store.merge_verdicts(make_df(spark, delivery, to_ddl(VERDICT_COLUMNS)))

        labels_df = store.read().select(
            "seq", "previous_label", "is_fraud", "update_id"
        )
        assert_same_rows(
            labels_df,
            [
                (1, 0, 1, 1),
                (2, 0, 0, 5),
                (3, 0, 0, None),
                (4, 0, 1, 1),
                (5, 0, 0, None),
            ],
        )

    def test_late_arriving_payment_updates_alerts_after_interrupted_merge(
        self, spark, store, tmp_path
    ):
        alert_book = AlertBook(
            spark, str(tmp_path / "book"), THIRD_PAYMENT_MODEL, RUN_TIME
        )
        alert_book.build(store.read())
        delivery_df = make_df(spark, [payment(0, transaction_id="late")])

        with stop_before_writing("alerts"), pytest.raises(Stopped):
            store.merge_delivery(delivery_df, alert_book)
        assert store.read().count() == 5
        assert_same_rows(alert_book.alerts.read(), [("t3",)])

        assert (
            store.merge_delivery(
                make_df(spark, [payment(7, user_id=2)]), alert_book
            ).collect()
            == []
        )
        changes_df = store.merge_delivery(delivery_df, alert_book)
        assert_same_rows(
            changes_df.select("transaction_id", "alert_change"),
            [("t2", "raised"), ("t3", "withdrawn")],
        )
        assert store.merge_delivery(delivery_df, alert_book).collect() == []
        assert_same_rows(alert_book.alerts.read(), [("t2",)])
