"""Users who are tied together by shared devices.

Users are only ever joined to devices, never to each other, so a kiosk with a million users costs a million
links rather than all their pairs, and no user or device has to be left out for being busy.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
)

from riskloom.operators.components import connected_components, get_max_task_edges
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import stack
from riskloom.operators.slicing import get_shuffle_partitions
from riskloom.sources.workspace import pin, row_count, stage

_DISTANCE_SCHEMA = "user_id bigint, hops int, nearest_source bigint"
# A piece that is still too large for a task after this many hops is taken to consist of long chains.
_HOPS_BEFORE_DOUBLING = 16


def find_device_sharing_rings(payments: DataFrame) -> DataFrame:
    """For each user: the least user of their ring as `ring_id`, its size, and how many in it have known fraud."""
    users, links = _build_user_device_graph(payments)
    members = pin(_with_components(users, links))
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_users"),
        count_if("has_fraud").alias("ring_fraud_users"),
    )
    return lookup_join(
        members, rings, ["component"], "inner", spread_by="user_id"
    ).drop("component", "has_fraud")


def compute_distance_to_fraud(payments: DataFrame) -> DataFrame:
    """For each user: the fewest `hops` to a user with known fraud, and the least such `nearest_source`.

    The search spreads from all sources at once. Reached users leave the graph, which falls into pieces;
    pieces that are small enough are searched inside a task, and the chains of those that stay large are
    shortened by pointer doubling, so a long chain does not cost a job per hop.
    """
    users, links = _build_user_device_graph(payments)
    sources = users.filter("has_fraud").selectExpr(
        "user_id", "user_id AS nearest_source"
    )
    settled = [sources.withColumn("hops", lit(0))]
    # A link has a `nearest_source` if its user was reached in the latest step, `hops` away from it.
    links = stage(_mark_reached(links, sources))
    hops = 0
    limit = get_max_task_edges(payments.sparkSession)
    while row_count(links) > limit:
        links, reached = _expand_frontier(links)
        hops += 1
        settled.append(reached.withColumn("hops", lit(hops)))
        if row_count(reached) == 0:
            break
        # Finding the pieces takes several jobs, so it is tried only after 2, 4, 8, ... hops.
        if hops > 1 and hops.bit_count() == 1 and row_count(links) > limit:
            small, links = _split_small_components(links, limit)
            settled.append(_run_local_bfs(small, hops))
        if hops == _HOPS_BEFORE_DOUBLING and row_count(links) > limit:
            settled.append(_search_contracted_graph(links, hops))
            break
    else:
        settled.append(_run_local_bfs(_split_small_components(links, limit)[0], hops))
    return users.join(stack(*settled), "user_id", "left").select(
        "user_id", "hops", "nearest_source"
    )


def _build_user_device_graph(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every user with `has_fraud`, and their links to devices that have more than one user."""
    has_fraud = bool_or(expr("is_fraud <=> 1")).alias("has_fraud")
    uses = pin(
        payments.filter("user_id IS NOT NULL")
        .groupBy("user_id", "device_id")
        .agg(has_fraud)
    )
    users = uses.groupBy("user_id").agg(bool_or("has_fraud").alias("has_fraud"))
    return users, _get_shared_device_edges(uses)


def _get_shared_device_edges(uses: DataFrame) -> DataFrame:
    """The distinct uses of shared devices, each with the device's least user as its `hub`."""
    devices = uses.groupBy("device_id").agg(
        F.min("user_id").alias("hub"), count("*").alias("users")
    )
    shared = lookup_join(
        uses, devices.filter("users > 1"), ["device_id"], "inner", spread_by="user_id"
    )
    return stage(shared.select("user_id", "device_id", "hub"))


def _with_components(users: DataFrame, links: DataFrame) -> DataFrame:
    """Add each distinct user's `component`. Linking a device's users to its hub connects them all."""
    components = connected_components(
        links.filter("user_id != hub").selectExpr("user_id AS a", "hub AS b")
    )
    joined = users.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "user_id"))


def _mark_reached(links: DataFrame, reached: DataFrame) -> DataFrame:
    return lookup_join(
        links.select("user_id", "device_id"),
        reached,
        ["user_id"],
        spread_by="device_id",
    )


def _expand_frontier(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the links of the users not reached before, and those of them who are reached now."""
    least_source = F.min("nearest_source").alias("nearest_source")
    devices = (
        links.filter("nearest_source IS NOT NULL")
        .groupBy("device_id")
        .agg(least_source)
    )
    unreached = links.filter("nearest_source IS NULL").select("user_id", "device_id")
    offers = lookup_join(
        unreached, devices, ["device_id"], "inner", spread_by="user_id"
    )
    reached = stage(offers.groupBy("user_id").agg(least_source))
    return stage(_mark_reached(unreached, reached)), reached


def _split_small_components(
    links: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links of connected pieces within the limit, packed into `task` groups, and all other links."""
    users = pin(
        _with_components(
            links.groupBy("user_id").agg(count("*").alias("links")),
            _get_shared_device_edges(links),
        )
    )
    small = (
        users.groupBy("component")
        .agg(F.sum("links").alias("size"))
        .filter(col("size") <= limit)
    )
    n_tasks = max(
        math.ceil(row_count(links) / limit), get_shuffle_partitions(links.sparkSession)
    )
    tasks = small.select("component", pmod(F.hash("component"), n_tasks).alias("task"))
    user_tasks = lookup_join(
        users, tasks, ["component"], "inner", spread_by="user_id"
    ).select("user_id", "task")
    packed = stage(lookup_join(links, user_tasks, ["user_id"], spread_by="device_id"))
    return packed.filter("task IS NOT NULL"), stage(
        packed.filter("task IS NULL").drop("task")
    )


def _search_contracted_graph(links: DataFrame, hops_so_far: int) -> DataFrame:
    """Finish the search with one pass per junction on a path, rather than one per link."""
    steps = links.selectExpr(
        "stack(2, concat('u', user_id), concat('d', device_id), nearest_source,"
        " concat('d', device_id), concat('u', user_id), NULL) AS (node, first, source)"
    )
    is_passage = expr("count(*) = 2 AND count(source) = 0 AS is_passage")
    nodes = stage(
        steps.groupBy("node").agg(F.min("source").alias("source"), is_passage)
    )
    walks = _compress_paths(
        lookup_join(steps.drop("source"), nodes, ["node"], "inner", spread_by="first")
    )
    best = improved = stage(
        nodes.filter("source IS NOT NULL").selectExpr(
            "node AS end", "0L AS distance", "source"
        )
    )
    while row_count(improved):
        reached = lookup_join(walks, improved, ["end"], "inner", spread_by="node")
        offers = reached.selectExpr(
            "node AS end", "distance + length AS distance", "source", "true AS is_new"
        )
        # Known distances have a null `is_new`, and so win ties.
        least = (
            stack(best, offers)
            .groupBy("end")
            .agg(F.min(struct("distance", "source", "is_new")).alias("best"))
        )
        merged = stage(least.select("end", "best.*"))
        best = merged.drop("is_new")
        improved = stage(merged.filter("is_new").drop("is_new"))
    return best.filter("startswith(end, 'u') AND distance > 0").selectExpr(
        "bigint(substr(end, 2)) AS user_id",
        f"int({hops_so_far} + distance DIV 2) AS hops",
        "source AS nearest_source",
    )


def _compress_paths(steps: DataFrame) -> DataFrame:
    """Follow each step from its `node` through all passages to its `end`. Every pass doubles the `length` covered."""
    own = ("node", "is_passage", "first")
    walks = stage(
        steps.selectExpr(*own, "node AS previous", "first AS end", "1L AS length")
    )
    for _ in range(row_count(walks).bit_length() - 1):
        ways = collect_list(struct("first", "previous", "end", "length")).alias("ways")
        onward = (
            walks.filter("is_passage")
            .groupBy("node")
            .agg(ways)
            .withColumnRenamed("node", "end")
        )
        ahead = expr("get(filter(ways, way -> way.first != previous), 0)")
        extended = (
            lookup_join(walks, onward, ["end"], spread_by="node")
            .withColumn("ahead", ahead)
            .selectExpr(
                *own,
                "coalesce(ahead.previous, previous) AS previous",
                "coalesce(ahead.end, end) AS end",
                "length + coalesce(ahead.length, 0) AS length",
            )
        )
        walks = stage(extended)
    return walks


def _run_local_bfs(links: DataFrame, hops_so_far: int) -> DataFrame:
    """Finish the breadth-first search inside each `task` group of links."""

    def search(table: pa.Table) -> pa.Table:
        devices_of, users_of, frontier = {}, {}, {}
        for user, device, source in zip(
            *table.select(["user_id", "device_id", "nearest_source"])
            .to_pydict()
            .values()
        ):
            devices_of.setdefault(user, []).append(device)
            users_of.setdefault(device, []).append(user)
            if source is not None:
                frontier[user] = source
        found, seen, hops = [], set(frontier), hops_so_far
        while frontier:
            hops += 1
            reached = {}
            # The least source goes first, so it is the one that claims each device and each user.
            for user in sorted(frontier, key=frontier.get):
                for device in devices_of[user]:
                    unseen = set(users_of.pop(device, ())) - seen
                    reached.update(dict.fromkeys(unseen, frontier[user]))
                    seen |= unseen
            found += [
                {"user_id": user, "hops": hops, "nearest_source": source}
                for user, source in reached.items()
            ]
            frontier = reached
        return pa.Table.from_pylist(
            found,
            pa.schema({"user_id": "int64", "hops": "int32", "nearest_source": "int64"}),
        )

    return links.groupBy("task").applyInArrow(search, _DISTANCE_SCHEMA)
