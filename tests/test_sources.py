"""Tests for file sources and sinks. All malformed lines and files are synthetic."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.queries.tables import RUN_TIME
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.sinks import read_alerts, write_alerts, write_by_day, write_table
from riskloom.sources.transactions import read_csv, read_transactions
from riskloom.sources.workspace import (
    pin,
    make_scratch_path,
    get_shared_folder,
    stage,
    staging_scope,
)
from tests.comparison import assert_same_rows
from tests.made_up import make_df, make_edge_case_payments, payment, write_parquet


def test_extra_csv_columns_are_preserved_without_name_collisions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "amount,Country,memo.text,velocity_1h\n1e3,XA,hello,0\n"
    )
    row = read_csv(spark, str(tmp_path / "*.csv")).first().asDict()
    assert (row["amount"], row["country"], row["Country_extra"], row["memo.text"]) == (
        1000.0,
        None,
        "XA",
        "hello",
    )
    assert "velocity_1h" not in row


def test_csv_and_parquet_are_normalized_to_common_schema(spark, tmp_path, caplog):
    write_parquet(tmp_path / "typed.parquet", [(5.0, 2)], "user_id double, amount int")
    (tmp_path / "text.csv").write_text("amount,device_id\n3,\n")

    payments_df = read_transactions(spark, str(tmp_path), RUN_TIME).payments

    assert dict(payments_df.dtypes)["user_id"] == "bigint"
    expected = [("parquet", 5, 0, 2.0, RUN_TIME), ("csv", 0, None, 3.0, RUN_TIME)]
    assert_same_rows(
        payments_df.select(
            "source_format", "user_id", "device_id", "amount", "event_time"
        ),
        expected,
    )
    assert "user_id is absent from 1 file(s), such as text.csv" in caplog.text


def test_reads_partitioned_parquet_table(spark, tmp_path):
    source_df = make_df(spark, [payment(1), payment(2, country="XB")])
    source_df.write.partitionBy("country", "channel").parquet(str(tmp_path / "in"))
    payments_df = read_transactions(spark, str(tmp_path / "in"), RUN_TIME).payments
    assert_same_rows(payments_df.select("seq", "country"), [(1, "XA"), (2, "XB")])


def test_colon_in_file_name_raises_descriptive_error(spark, tmp_path):
    (tmp_path / "export 10:30.csv").write_text("amount\n1\n")
    with pytest.raises(ValueError, match="colon; rename"):
        read_csv(spark, str(tmp_path))


def test_extra_columns_use_declared_or_inferred_types_and_malformed_lines_are_logged(
    spark, tmp_path, caplog
):
    (tmp_path / "a.csv").write_text(
        "event_time,fee,items,code\n01/02/2024 10:00,1.5,2,7\nsoon,NA,many,7b\n1,2,3,4,5\n"
    )
    typed_df = read_csv(spark, str(tmp_path), {"items": "int"}, ["dd/MM/yyyy HH:mm"])
    expected = [(RUN_TIME.replace(hour=10), 1.5, 2, "7"), (None, None, None, "7b")]
    assert_same_rows(typed_df.select("event_time", "fee", "items", "code"), expected)
    assert "Left out 1 line(s)" in caplog.text


def test_defaults_apply_only_to_parquet_files_missing_the_column(
    spark, tmp_path, caplog
):
    write_parquet(tmp_path / "whole.parquet", [payment(1, device_id=None)])
    write_parquet(
        tmp_path / "short é 1%.parquet", [(2, 5.0)], "seq bigint, amount double"
    )
    payments_df = read_transactions(spark, str(tmp_path), RUN_TIME).payments
    assert_same_rows(
        payments_df.select("seq", "device_id", "country"),
        [(1, None, "XA"), (2, 0, "0")],
    )
    assert (
        "typing_speed is absent from 1 file(s), such as short é 1%.parquet"
        in caplog.text
    )


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "note.txt").write_text("amount\n1\n")
    with pytest.raises(FileNotFoundError, match="not found"):
        read_transactions(spark, str(tmp_path / "missing"), RUN_TIME)
    with pytest.raises(FileNotFoundError, match="No .parquet or .csv files"):
        read_transactions(spark, str(tmp_path), RUN_TIME)
    with pytest.raises(ValueError, match="Unsupported file format"):
        read_transactions(spark, str(tmp_path / "note.txt"), RUN_TIME)


def test_write_alerts_round_trips_values_sorts_by_time_and_overwrites(spark, tmp_path):
    path = str(tmp_path / "alerts")
    csv_edge_cases = [
        payment(1000 + n, channel=text)
        for n, text in enumerate(
            ("a\r\nb", "a\rb", "\t", '"', '""', "\\", "\0", "x" * 9000)
        )
    ]
    alerts_df = make_df(spark, make_edge_case_payments(200) + csv_edge_cases)
    write_alerts(make_df(spark, [payment(-1)]), path)

    assert_same_rows(write_alerts(alerts_df, path), alerts_df, tolerance=0)
    assert read_alerts(spark, path).dtypes == alerts_df.dtypes
    times = []
    for part_file in sorted(Path(path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            times += [row["event_time"] for row in csv.DictReader(csv_file)]
    assert len(times) == 208
    assert times == sorted(times, key=lambda time: (time == "", time))


@pytest.mark.parametrize("write", [write_table, write_alerts, write_by_day])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(make_df(spark, [payment(1)]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


class TestBatchTable:
    SCHEMA = "id int, text string"

    def test_later_batches_upsert_and_delete_rows(self, spark, tmp_path):
        table = BatchTable(spark, str(tmp_path), ["id"], self.SCHEMA)
        assert table.read().collect() == []
        table.replace(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], self.SCHEMA))
        table.write(
            1,
            make_df(spark, [(1, "A"), (4, "d")], self.SCHEMA),
            removed=make_df(spark, [(2,)], "id int"),
        )
        table.write(
            2,
            make_df(spark, [(2, "B")], self.SCHEMA),
            removed=make_df(spark, [(4,)], "id int"),
        )

        expected = [(1, "A"), (2, "B"), (3, "c")]
        assert_same_rows(BatchTable(spark, str(tmp_path), ["id"]).read(), expected)
        assert_same_rows(table.read(before=2), [(1, "A"), (3, "c"), (4, "d")])
        table.compact()
        assert_same_rows(table.read(), expected)
        assert {
            Path(file).parent.parent.name for file in table.read().inputFiles()
        } == {"snapshots"}

    def test_keyed_table_auto_compacts(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr("riskloom.sources.batch_table._BATCHES_PER_SNAPSHOT", 2)
        table = BatchTable(spark, str(tmp_path), ["id"])
        for batch_no in range(3):
            table.write(
                batch_no, make_df(spark, [(batch_no % 2, str(batch_no))], self.SCHEMA)
            )
        assert_same_rows(table.read(), [(0, "2"), (1, "1")])
        assert {Path(file).parent.name for file in table.read().inputFiles()} == {
            "batch_no=1",
            "batch_no=2",
        }

    def test_append_only_table_auto_compacts(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr("riskloom.sources.batch_table._BATCHES_PER_SNAPSHOT", 2)
        table = BatchTable(spark, str(tmp_path))
        for batch_no in range(3):
            table.write(batch_no, make_df(spark, [(0, str(batch_no))], self.SCHEMA))
        assert_same_rows(table.read(), [(0, "0"), (0, "1"), (0, "2")])
        assert {Path(file).parent.name for file in table.read().inputFiles()} == {
            "batch_no=1",
            "batch_no=2",
        }

    def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(
        self, spark, tmp_path
    ):
        table = BatchTable(spark, str(tmp_path))
        table.write(3, make_df(spark, [(1, "a")], self.SCHEMA))
        write_parquet(
            tmp_path / "changes" / "batch_no=4" / "part-0.parquet",
            [(9, "left by a stopped run")],
            self.SCHEMA,
        )
        assert_same_rows(table.read(), [(1, "a")])

        table.write(4, make_df(spark, [(2, "b")], self.SCHEMA))
        table.write(4, make_df(spark, [(2, "again")], self.SCHEMA))
        assert_same_rows(table.read(), [(1, "a"), (2, "b")])
        with pytest.raises(ValueError, match="cannot follow"):
            table.write(1, make_df(spark, [], self.SCHEMA))

    def test_reading_unwritten_table_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            BatchTable(spark, str(tmp_path)).read()


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))

    checkpointed_dfs = [pin(spark.range(num_rows)) for num_rows in (4, 5)]

    first_path, second_path = (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    )
    assert first_path.parent == second_path.parent
    assert [df.count() for df in checkpointed_dfs] == [4, 5]
    assert make_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_staging_scope_cleans_up_only_its_own_data(spark):
    shared_dir = Path(get_shared_folder(spark))
    outer_df = stage(spark.range(3))
    existing_paths = set(shared_dir.iterdir())
    with staging_scope(spark):
        assert stage(outer_df.filter("id > 0")).count() == 2
    assert set(shared_dir.iterdir()) == existing_paths
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
