"""Small test datasets and helpers to build them. All payments, IDs and labels are synthetic."""

import math
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.models.forest import Forest, Node
from riskloom.operators.components import MAX_TASK_EDGES_SETTING
from riskloom.operators.slicing import MIN_SLICE_ROWS_CONF
from riskloom.queries.tables import RUN_TIME, TABLE_COLUMNS, get_table_path
from riskloom.schema import PAYMENT_COLUMNS, to_ddl
from riskloom.sources.workspace import MAX_BROADCAST_BYTES_SETTING

START = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Flags only a user's third payment, so any late-arriving payment changes which one raises the alert.
THIRD_PAYMENT_MODEL = Forest(
    [
        [
            Node("tx_count_1d", 2.5, yes_child=1, no_child=2),
            Node(leaf_value=-3.0),
            Node("tx_count_1d", 3.5, yes_child=3, no_child=4),
            Node(leaf_value=3.0),
            Node(leaf_value=-3.0),
        ]
    ]
)

SMALL_MODEL = Forest(
    [
        [Node(leaf_value=-1.0)],
        [
            Node("fraud_risk_score_weighted", 3.5, yes_child=1, no_child=2),
            Node(leaf_value=-0.5),
            Node(leaf_value=2.5),
        ],
        [
            Node(
                "merchant_category", category='it\'s \\ "odd"', yes_child=1, no_child=2
            ),
            Node(leaf_value=1.0),
            Node("unique_devices_30d", 2.5, yes_child=3, no_child=4),
            Node(leaf_value=-0.25),
            Node(leaf_value=0.5),
        ],
        [
            Node("tx_count_7d", 6.5, yes_child=1, no_child=2),
            Node(leaf_value=0.75),
            Node(leaf_value=0.0),
        ],
    ]
)

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "web",
    "Web",
    " web ",
    "NA",
    "null",
    "café",
    "雑貨",
    'a,"b"',
    'it\'s \\ "odd"',
    "#1",
    "two\nlines",
)


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, rows: Iterable, schema: str = to_ddl(PAYMENT_COLUMNS)
) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing keys become null). Defaults to the payment schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path | str, rows: Iterable, schema: str = to_ddl(PAYMENT_COLUMNS)
) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def payment(seq: int, **changes: object) -> dict:
    """Build a payment record whose defaults score no rule points, with `changes` applied as overrides."""
    defaults = ("web", "card", "XA", 3.0, 0.5, 1.0, 0, None)
    values = (seq, f"t{seq}", START + seq * HOUR, 1, 10, 20.0, "books", *defaults)
    return {**dict(zip(PAYMENT_COLUMNS, values, strict=True)), **changes}


def make_edge_case_payments(num_rows: int, seed: int = 0) -> list[dict]:
    """Generate payments with missing and extreme values, timestamps on window boundaries, and skewed keys."""
    rng = random.Random(seed)
    null_or_non_finite = (None, math.nan, math.inf, -math.inf)
    boundary_offsets = [
        window + delta
        for window in (0 * HOUR, HOUR, DAY, 7 * DAY, 30 * DAY, 60 * DAY)
        for delta in (-TICK, 0 * TICK, TICK)
    ]
    # The second and third fall in New York DST transitions: a nonexistent and an ambiguous local time.
    anchor_times = (
        RUN_TIME,
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime(2023, 12, 31),
        datetime(1970, 1, 2),
    )

    def sample_skewed(hot_value: object, other_values: Iterable) -> object:
        return hot_value if rng.random() < 0.35 else rng.choice(list(other_values))

    return [
        {
            "seq": 3 * index,
            "transaction_id": sample_skewed(
                "common", (None, "nan", "T1", *(f"t{n}" for n in range(num_rows)))
            ),
            "event_time": sample_skewed(
                None,
                (
                    anchor - offset
                    for anchor in anchor_times
                    for offset in boundary_offsets
                ),
            ),
            "user_id": sample_skewed(7, (None, -1, 0, *range(100, 112))),
            "device_id": sample_skewed(5, (None, None, -2, *range(200, 225))),
            "amount": rng.choice(
                (
                    *null_or_non_finite,
                    0.0,
                    -0.0,
                    -1.0,
                    -0.5,
                    -40.25,
                    990000.0,
                    *(rng.randrange(1, 800) / 4 for _ in range(20)),
                )
            ),
            **{
                name: rng.choice(EDGE_CASE_STRINGS)
                for name in (
                    "merchant_category",
                    "channel",
                    "payment_method",
                    "country",
                )
            },
            "typing_speed": rng.choice(
                (*null_or_non_finite, 1.0, 2.0, 3.0, 3.5, 4.0, 6.0, 6.01)
            ),
            "nav_speed": rng.choice(
                (*null_or_non_finite, 0.1, 0.3, 0.4, 0.5, 0.6, 1.0, 1.5)
            ),
            "geo_distance_km": rng.choice(
                (*null_or_non_finite, -1.0, 3.0, 50.0, 50.5, 1000.0, 1500.0)
            ),
            "is_fraud": rng.choice((None, 0, 0, 0, 1, 1, 2)),
            "fraud_type": rng.choice((None, "", "takeover", "Takeover")),
        }
        for index in range(num_rows)
    ]


def make_edge_case_tables(num_rows: int, seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables of a data folder, with duplicate rows, unmatched join keys and malformed strings."""
    rng = random.Random(seed)
    payments = make_edge_case_payments(num_rows, seed)
    updates = make_edge_case_payments(num_rows // 3, seed + 1)
    scores = (
        None,
        math.nan,
        math.inf,
        -0.25,
        -0.0,
        0.0,
        0.1,
        0.29,
        0.3,
        0.5,
        0.5,
        0.5,
        0.57,
        0.85,
        0.85,
        0.9,
        1.0,
        1.5,
    )
    timestamps = [START + offset * 9 * DAY for offset in range(-2, 5)]
    dirty_values = (
        "",
        "NA",
        " nan",
        "17d",
        "2,450",
        "1e999",
        " 1e3 ",
        "+.5",
        "1.0",
        "1.00",
        "007",
        "9223372036854775808",
        "４２",
    )
    dirty_timestamps = (
        "2023-02-29",
        "2023-08-01T10:00:00Z",
        " 2023-08-01 00:10:00.5+05:30 ",
        "2023-08-01 24:00:00",
        "05/08/2023",
    )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[:1] * (len(rows) // 2) + rows[::7]

    def to_noisy_string(name: str, value: object) -> str | None:
        if rng.random() < 0.3:
            return rng.choice(
                dirty_timestamps if name == "event_time" else dirty_values
            )
        return None if value is None else str(value)

    return {
        "payments": payments,
        "payment_updates": add_duplicates(updates),
        "payments_text": [
            {
                **{name: to_noisy_string(name, value) for name, value in row.items()},
                "seq": row["seq"],
            }
            for row in payments
        ],
        "label_updates": add_duplicates(
            [
                {
                    **row,
                    "update_id": row["seq"],
                    "decided_at": rng.choice((None, *timestamps[:2])),
                }
                for row in updates
            ]
        ),
        "login_signals": add_duplicates(
            [
                {**row, "failed_logins": rng.choice((None, -3, 0, 1, 4))}
                for row in payments[::2] * 2
            ]
        ),
        "score_log": add_duplicates(
            [
                {
                    "seq": row["seq"] + (rng.random() < 0.1),
                    "scored_at": rng.choice(timestamps),
                    "model_score": rng.choice(
                        (*scores, *(rng.random() for _ in range(8)))
                    ),
                    "challenger_score": rng.choice(scores),
                    "is_fraud": rng.choice((None, 0, 0, 1, 1, 2)),
                }
                for row in payments
            ]
        ),
    }


def write_data_folder(
    spark: SparkSession, folder: Path, tables: dict[str, list[dict]]
) -> str:
    for name, rows in tables.items():
        write_parquet(
            get_table_path(str(folder), name), rows, to_ddl(TABLE_COLUMNS[name])
        )
    SMALL_MODEL.save(spark, get_table_path(str(folder), "model_trees"))
    return str(folder)


@contextmanager
def tiny_slices(spark: SparkSession, task_links: int = 12) -> Iterator[None]:
    """Temporarily lower the size thresholds so that small inputs exercise the large-scale code paths."""
    settings = {
        MIN_SLICE_ROWS_CONF: 1,
        MAX_BROADCAST_BYTES_SETTING: 0,
        MAX_TASK_EDGES_SETTING: task_links,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
