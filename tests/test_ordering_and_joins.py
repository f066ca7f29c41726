"""Tests for ranking, cumulative sums and joins on skewed keys."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from riskloom.operators.joins import attach_features, lookup_join, sparse_lookup_join
from riskloom.operators.key_filter import build_bloom_filter
from riskloom.operators.ordering import (
    add_cumulative_sums,
    fraction_to_row_count,
    select_top_fraction,
)
from riskloom.sources.workspace import pin
from tests.comparison import assert_same_rows
from tests.made_up import START, make_df, payment, tiny_slices

# A third of the rows have a null key, a third share one hot key, and the rest are spread across many keys.
ROWS = [
    (seq, (None, "busy", f"key-{seq % 40}")[seq % 3], seq % 7 - 3) for seq in range(300)
]
SCHEMA = "seq bigint, key string, value bigint"


def test_cumulative_sums(spark, whole_or_sliced):
    expected = []
    for key in {key for _, key, _ in ROWS}:
        group = sorted(
            (row for row in ROWS if row[1] == key), key=lambda row: (row[2], row[0])
        )
        sums = list(accumulate(value for _, _, value in group))
        expected += [
            (*row, i + 1, len(group), sums[i], sums[-1]) for i, row in enumerate(group)
        ]
    assert_same_rows(
        add_cumulative_sums(
            make_df(spark, ROWS, SCHEMA), ["value", "seq"], ["value"], by=["key"]
        ),
        expected,
    )


def test_row_numbering_across_hundreds_of_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 60)
    with tiny_slices(session):
        numbered_df = add_cumulative_sums(session.range(240), ["id"])
    assert [tuple(row) for row in numbered_df.collect()] == [
        (i, i + 1, 240) for i in range(240)
    ]


def test_ties_at_cutoff_do_not_add_rows_to_top_fraction(spark, whole_or_sliced):
    scored_df = make_df(
        spark,
        [(seq, 0.5 if seq else 0.1) for seq in range(100)],
        "seq bigint, model_score double",
    )
    assert_same_rows(
        select_top_fraction(scored_df, 0.29).select("seq", "place"),
        [(seq, seq) for seq in range(1, 30)],
    )


def test_fraction_to_row_count_is_exact_and_at_least_one(spark):
    sizes_df = make_df(
        spark, [(0,), (99,), (199,), (200,), (10**15 + 99,)], "rows bigint"
    )
    assert [
        size
        for (size,) in sizes_df.select(
            fraction_to_row_count(col("rows"), 0.01)
        ).collect()
    ] == [1, 1, 1, 2, 10**13]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, sliced, how):
    df = make_df(spark, ROWS, SCHEMA)
    lookup_df = make_df(
        spark,
        [("busy", 1), ("busy", 2), ("key-2", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_lookup_join_handles_different_join_key_types(spark, sliced):
    df = spark.range(90).selectExpr("id AS seq", "7L AS key")
    assert (
        lookup_join(
            df,
            make_df(spark, [(7, "found")], "key int, value string"),
            ["key"],
            "inner",
        ).count()
        == 90
    )


def test_lookup_table_is_broadcast_only_when_measured_size_is_small(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(10).selectExpr("id AS seq", "id AS key")

    def is_broadcast(lookup_df):
        lookup_join(df, lookup_df, ["key"]).explain()
        return "Broadcast" in capsys.readouterr().out

    def make_lookup_df(text_length):
        return session.range(100).selectExpr(
            "id AS key", f"repeat(string(id % 10), {text_length}) AS text"
        )

    assert is_broadcast(pin(make_lookup_df(10)))
    assert not is_broadcast(pin(make_lookup_df(1_000_000)))
    assert not is_broadcast(make_lookup_df(10))


def test_duplicate_feature_keys_fan_out_only_when_collapse_is_disabled(spark):
    payments_df = make_df(spark, [payment(1, event_time=START), payment(2)]).withColumn(
        "logins", lit(99)
    )
    schema = "user_id bigint, event_time timestamp_ntz, logins int, risk double"
    features_df = make_df(spark, [(1, START, -1, 1.0), (1, START, -2, 2.0)], schema)

    collapsed_df = attach_features(payments_df, features_df).select(
        "seq", "logins", "risk"
    )
    assert_same_rows(collapsed_df, [(1, -1, 1.5), (2, 0, 0.0)])
    assert_same_rows(
        attach_features(payments_df, features_df, collapse=False).select(
            "seq", "logins"
        ),
        [(1, -1), (1, -2), (2, 0)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_sparse_lookup_join_matches_plain_join(spark, sliced, how):
    df = make_df(spark, ROWS, SCHEMA)
    lookup_df = pin(
        make_df(
            spark,
            [("busy", 1), ("key-5", 2), ("absent", 3), (None, 4)],
            "key string, found int",
        )
    )
    assert_same_rows(
        sparse_lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize(
    ("keys", "max_pages", "most_strays"), [(0, 9, 0), (5000, 9, 500), (5000, 1, 8000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, keys, max_pages, most_strays
):
    bloom_filter = build_bloom_filter(pin(spark.range(keys)), ["id"], max_pages)
    df = spark.range(30_000)
    candidate_ids = [row.id for row in bloom_filter.possible_matches(df).collect()]
    rejected_ids = [row.id for row in bloom_filter.certain_misses(df).collect()]
    assert sorted(candidate_ids + rejected_ids) == list(range(30_000))
    assert min(rejected_ids) >= keys and len(candidate_ids) <= keys + most_strays
    assert bloom_filter.pages.count() <= max_pages
