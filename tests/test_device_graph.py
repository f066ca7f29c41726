"""Test device-sharing rings and distances to fraud against a reference breadth-first search."""

import random
from contextlib import nullcontext

import pytest

from riskloom.operators.components import MAX_TASK_EDGES_SETTING
from riskloom.operators.device_graph import (
    compute_distance_to_fraud,
    find_device_sharing_rings,
)
from riskloom.queries.entities import device_sharing_rings, fraud_proximity
from riskloom.queries.tables import read_raw_payments
from tests.brute_force import compute_user_distances
from tests.comparison import assert_same_rows
from tests.made_up import make_df, payment, tiny_slices


def make_graph_payments():
    """Build payments that cover several user-device graph shapes.

    Includes a long chain with fraud at both ends, a high-degree device, a fraud-free ring, isolated users and null IDs.
    """
    chain_users = random.Random(0).sample(range(100, 141), 41)
    edges = [
        (user, 1000 + pos + offset)
        for pos, user in enumerate(chain_users)
        for offset in (0, 1)
    ]
    edges += [(user, 7) for user in range(200, 240)] + [
        (239, 8),
        (300, 8),
        (300, 9),
        (301, 9),
    ]
    edges += [
        (400, 40),
        (401, 40),
        (401, 41),
        (-5, 41),
        (500, None),
        (501, None),
        (502, 50),
        (None, 50),
        (None, 7),
    ]
    fraud_users = {chain_users[0], chain_users[-1], 210, 205, 500, None}
    return [
        payment(
            seq,
            user_id=user,
            device_id=device,
            is_fraud=1 if user in fraud_users else None,
        )
        for seq, (user, device) in enumerate(edges * 2)
    ]


def expected_rings_and_distances(payments):
    fraud_users = {row["user_id"] for row in payments if row["is_fraud"] == 1}
    rings, distances = [], []
    for user, hops in compute_user_distances(payments).items():
        rings.append((user, min(hops), len(hops), len(fraud_users & hops.keys())))
        distances.append(
            (
                user,
                *min(
                    ((hops[source], source) for source in fraud_users & hops.keys()),
                    default=(None, None),
                ),
            )
        )
    return rings, distances


@pytest.mark.parametrize("task_links", [None, 12])
def test_rings_match_bfs(spark, task_links):
    payments = make_graph_payments()
    with tiny_slices(spark, task_links) if task_links else nullcontext():
        assert_same_rows(
            find_device_sharing_rings(make_df(spark, payments)),
            expected_rings_and_distances(payments)[0],
        )


@pytest.mark.parametrize("task_links", [10_000, 68])
def test_distances_match_bfs(spark, task_links):
    limited_session = spark.newSession()
    limited_session.conf.set(MAX_TASK_EDGES_SETTING, task_links)
    payments = make_graph_payments()
    assert_same_rows(
        compute_distance_to_fraud(make_df(limited_session, payments)),
        expected_rings_and_distances(payments)[1],
    )


def test_job_count_is_bounded_for_chain_exceeding_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr("riskloom.operators.device_graph._HOPS_BEFORE_DOUBLING", 1)
    limited_session = spark.newSession()
    limited_session.conf.set(MAX_TASK_EDGES_SETTING, 500)
    chain_payments = [
        payment(
            0,
            user_id=10_000 + pos,
            device_id=10_000 + pos + offset,
            is_fraud=int(pos in (0, 5000)),
        )
        for pos in range(5001)
        for offset in (0, 1)
    ]
    expected_chain_distances = [
        (10_000 + pos, *min((pos, 10_000), (5000 - pos, 15_000))) for pos in range(5001)
    ]
    tracker = spark.sparkContext.statusTracker()
    baseline_job_id = max(tracker.getJobIdsForGroup(), default=0)

    distances_df = compute_distance_to_fraud(
        make_df(limited_session, chain_payments + make_graph_payments())
    )

    assert_same_rows(
        distances_df,
        expected_chain_distances
        + expected_rings_and_distances(make_graph_payments())[1],
    )
    assert max(tracker.getJobIdsForGroup()) - baseline_job_id < 200


def test_distances_are_null_for_large_graph_without_fraud(spark, sliced):
    payments = [payment(seq, user_id=seq) for seq in range(30)]
    assert_same_rows(
        compute_distance_to_fraud(make_df(spark, payments)),
        [(seq, None, None) for seq in range(30)],
    )


def test_empty_input(spark):
    assert (
        find_device_sharing_rings(make_df(spark, [])).collect()
        == compute_distance_to_fraud(make_df(spark, [])).collect()
        == []
    )


def test_queries_on_stored_payments(spark, medium_data):
    rings, distances = expected_rings_and_distances(
        read_raw_payments(spark, medium_data).collect()
    )
    assert_same_rows(device_sharing_rings(spark, medium_data), rings)
    assert_same_rows(fraud_proximity(spark, medium_data), distances)
