"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task runs union-find on its edges in bounded batches and proposes, as each node's
candidate leader, the node with the smallest hash in its local component. Each node is relabelled with its
smallest-hash candidate, and the resulting self-loops are dropped. This shrinks any graph by a constant factor,
including long chains, so the number of iterations until no edges remain is logarithmic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import (
    fits_broadcast,
    rename_columns,
    row_count,
    stage,
    staging_scope,
)

MAX_TASK_EDGES_SETTING = "spark.riskloom.maxTaskLinks"
_DEFAULT_MAX_TASK_EDGES = 250_000


def get_max_task_edges(spark: SparkSession) -> int:
    """Return the maximum number of edges that one task may hold in memory."""
    return int(spark.conf.get(MAX_TASK_EDGES_SETTING, str(_DEFAULT_MAX_TASK_EDGES)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of an edge list (integer columns `a` and `b`) to its `component`, identified by a member node."""
    with staging_scope(edges.sparkSession):
        edges = stage(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
        leader_maps = []
        while not leader_maps or row_count(edges):
            leader_maps.append(stage(_select_leaders(edges, seed=len(leader_maps))))
            edges = stage(_contract_edges(edges, leader_maps[-1]))
        components = rename_columns(leader_maps.pop(), "node", "component")
        for leaders in reversed(leader_maps):
            joined_df = lookup_join(
                leaders,
                rename_columns(stage(components), "leader", "component"),
                ["leader"],
                spread_by="node",
            )
            components = joined_df.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return stage(components, outlive_scope=True)


def union_edges(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge `edges` (one per column) into a copy of `roots`, which maps each node to its component's smallest node."""
    roots = roots.copy()
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    max_edges = get_max_task_edges(edges.sparkSession)

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), max_edges):
                a, b, rank_a, rank_b = (
                    column.to_numpy() for column in batch.slice(start, max_edges)
                )
                ranks, first_indices, endpoints = np.unique(
                    np.append(rank_a, rank_b), return_index=True, return_inverse=True
                )
                nodes = np.append(a, b)[first_indices]
                roots = union_edges(np.arange(len(ranks)), endpoints.reshape(2, -1))
                yield pa.record_batch(
                    {"node": nodes, "candidate": nodes[roots], "rank": ranks[roots]}
                )

    ranked_df = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    candidates_df = ranked_df.mapInArrow(
        generate_candidates, "node bigint, candidate bigint, rank bigint"
    )
    return candidates_df.groupBy("node").agg(
        min_by("candidate", "rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    def join_leader(df: DataFrame, node_col: str, other_col: str) -> DataFrame:
        return lookup_join(
            df,
            rename_columns(leaders, node_col, f"leader_{node_col}"),
            [node_col],
            "inner",
            spread_by=other_col,
        )

    leader_a_df = join_leader(edges, "a", "b")
    # `lookup_join` scans its input more than once unless it can broadcast the lookup table.
    relabelled_df = join_leader(
        leader_a_df if fits_broadcast(leaders) else stage(leader_a_df), "b", "a"
    ).filter("leader_a != leader_b")
    return relabelled_df.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
