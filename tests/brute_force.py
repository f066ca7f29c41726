"""Slow, obvious versions of the computations, in plain Python."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np

from riskloom.queries.tables import RUN_TIME
from tests.made_up import DAY, HOUR


def filled(payments: Iterable[dict]) -> list[dict]:
    def amount(value: float | None) -> float:
        return value if value is not None and math.isfinite(value) else 0.0

    return [
        {
            **row,
            "event_time": row["event_time"] or RUN_TIME,
            "amount": amount(row["amount"]),
        }
        for row in payments
    ]


def exact_mean(rows: Sequence[dict]) -> float:
    return float(sum(Fraction(row["amount"]) for row in rows) / len(rows))


def compute_history_features(payments: Iterable[dict]) -> list[tuple]:
    """For each payment: `seq`, lifetime count, 30-day mean, 30-day devices and both velocities."""
    rows, result = filled(payments), []
    for row in rows:
        if row["user_id"] is None:
            result.append((row["seq"], None, 0.0, 0, 0, 0))
            continue
        now = row["event_time"]
        own = [
            other
            for other in rows
            if other["user_id"] == row["user_id"] and other["event_time"] <= now
        ]
        so_far = [
            other
            for other in own
            if other["event_time"] < now or other["seq"] <= row["seq"]
        ]
        tied = sum(other["event_time"] == now for other in own)
        devices = {
            other["device_id"] for other in own if now - other["event_time"] <= 30 * DAY
        } - {None}
        mean = exact_mean(
            [other for other in so_far if now - other["event_time"] < 30 * DAY]
        )
        velocities = [
            sum(now - other["event_time"] < width for other in own) - tied // 2
            for width in (HOUR, DAY)
        ]
        result.append((row["seq"], len(so_far), mean, len(devices), *velocities))
    return result


def compute_arrival_windows(payments: Iterable[dict]) -> list[tuple]:
    """For each payment: `seq`, and the counts and mean over the payments that arrived up to it."""
    rows, result = filled(payments), []
    for row in rows:
        seen = [
            other
            for other in rows
            if row["user_id"] is not None
            and other["user_id"] == row["user_id"]
            and other["seq"] <= row["seq"]
        ]
        hour, day, month = (
            [
                other
                for other in seen
                if 0 * DAY <= row["event_time"] - other["event_time"] < width
            ]
            for width in (HOUR, DAY, 30 * DAY)
        )
        result.append(
            (row["seq"], len(hour), len(day), exact_mean(month) if month else 0.0)
        )
    return result


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    frauds = scores[labels == 1]
    others = np.sort(scores[labels == 0])
    beaten = np.searchsorted(others, frauds, "left") + np.searchsorted(
        others, frauds, "right"
    )
    return float(beaten.sum() / 2 / len(frauds) / len(others))


def compute_margin(trees: Sequence, inputs: dict) -> float:
    total = 0.0
    for tree in trees:
        node = tree[0]
        while not node.is_leaf:
            value = inputs[node.feature]
            answer = (
                value == node.category
                if node.threshold is None
                else value < node.threshold
            )
            node = tree[node.yes_child if answer else node.no_child]
        total += node.leaf_value
    return total


def compute_user_distances(payments: Iterable[dict]) -> dict[int, dict[int, int]]:
    """For each user, the number of shared-device links to every user that can be reached."""
    users_of = defaultdict(set)
    devices_of = defaultdict(set)
    for row in payments:
        if row["user_id"] is not None:
            devices_of[row["user_id"]] |= {row["device_id"]} - {None}
            users_of[row["device_id"]].add(row["user_id"])
    result = {}
    for start in devices_of:
        hops, queue = {start: 0}, [start]
        for user in queue:
            for neighbour in (
                set().union(*(users_of[device] for device in devices_of[user]))
                - hops.keys()
            ):
                hops[neighbour] = hops[user] + 1
                queue.append(neighbour)
        result[start] = hops
    return result
