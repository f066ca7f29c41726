"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds the candidates' weights. Candidates are hash-partitioned into
shards and queries into blocks. Each task searches one shard for one block, and the per-shard results are merged.

A shard is scanned in windows of ascending ids. Before each window, a query's threshold is its k-th best score so
far. The terms with the smallest upper bounds, which together cannot reach the threshold, are non-essential. Only
essential postings are traversed. The rest are probed in descending bound order while a candidate stays competitive.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    row_number,
    transform,
    xxhash64,
)

from riskloom.functions.values import is_finite
from riskloom.llm.repeats import salt_duplicates
from riskloom.sources.workspace import row_count, stage

# Non-essential bounds may sum to this fraction of the threshold. Any value up to 1 gives the same result. A probe
# costs much more than traversing a posting, so it is cheaper to traverse a few more terms and probe far fewer rows.
_NON_ESSENTIAL_SHARE = 0.4
# Windows start small so that thresholds rise early, then grow to a size whose postings still fit in the CPU cache.
_FIRST_WINDOW, _LARGEST_WINDOW = 64, 2048
_LEAST_SCORE = -(2**63) + 1
_GREATEST_SCORE = 2**63 - 1
_EMPTY_SLOT_SCORE = _LEAST_SCORE - 1


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return `vec_id` and `weights`, the floor of `scale` times each component of `embedding`.

    Rows are dropped if the vector is null or contains a null or non-finite component.
    """
    components = col("embedding").cast("array<double>")
    valid_df = embeddings.filter(forall(components, lambda value: is_finite(value)))
    return valid_df.select(
        "vec_id",
        transform(components, lambda value: floor(value * scale)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_rows: int = 16_384,
    block_rows: int = 1024,
) -> DataFrame:
    """Find the `k` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs need an integer `vec_id` and an integer array `weights`; other columns are ignored. Returns
    `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties are broken by ascending `vec_id`.

    Candidates with the query's own id are excluded. Rows with a null id, null weights or a null weight are dropped.
    Shorter vectors are zero-padded, and scores saturate at the 64-bit limits. Duplicate candidates are ranked
    individually. Queries are deduplicated, but different vectors with the same id each get their own ranking.
    Each task handles about `shard_rows` candidates and `block_rows` queries; neither setting affects the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stage(_filter_valid_vectors(queries).distinct())
    candidates = stage(_filter_valid_vectors(candidates))
    n_blocks = max(math.ceil(row_count(queries) / block_rows), 1)
    n_shards = max(math.ceil(row_count(candidates) / shard_rows), 1)

    def replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        exprs = [
            f"int(pmod(key, {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        ]
        return df.withColumn("key", xxhash64(*df.columns)).selectExpr("*", *exprs)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        scores, indices = _search_shard(
            _to_matrix(block["weights"]),
            query_ids,
            _to_matrix(shard["weights"]),
            ids,
            k,
        )
        is_hit = scores != _EMPTY_SLOT_SCORE
        query_keys = block.select(["vec_id", "key"]).take(np.nonzero(is_hit)[0])
        return pa.table(
            [*query_keys.columns, ids[indices[is_hit]], scores[is_hit]],
            ["query_id", "key", "vec_id", "score"],
        )

    by_block = replicate(queries, "block", n_blocks, "shard", n_shards).groupBy(
        "block", "shard"
    )
    by_shard = replicate(
        salt_duplicates(candidates, "vec_id"), "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    hits = by_block.cogroup(by_shard).applyInArrow(
        search, "query_id bigint, key bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "key").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(weights AS array<bigint>) AS weights"
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(weights, weight -> weight IS NOT NULL)"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_shard(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` scores in descending order, and the indices of those candidates in the shard."""
    scores = np.full((len(queries), k), _EMPTY_SLOT_SCORE)
    indices = np.zeros((len(queries), k), np.int64)
    n_terms = min(queries.shape[1], candidates.shape[1])
    dtype = _choose_exact_dtype(queries[:, :n_terms], candidates[:, :n_terms])
    queries = queries[:, :n_terms].astype(dtype)
    start = 0
    while len(queries) and start < len(candidates):
        stop = start + min(max(3 * start, _FIRST_WINDOW), _LARGEST_WINDOW)
        postings = np.ascontiguousarray(candidates[start:stop, :n_terms].T, dtype)
        thresholds = np.where(
            scores[:, -1] == _EMPTY_SLOT_SCORE, -np.inf, scores[:, -1].astype(dtype)
        )
        query_idx, hit_idx, hit_scores = _find_competitive_hits(
            queries, thresholds, postings
        )
        not_self = query_ids[query_idx] != candidate_ids[start + hit_idx]
        hit_scores = (
            hit_scores[not_self].clip(_LEAST_SCORE, _GREATEST_SCORE).astype(np.int64)
        )
        scores, indices = _merge_top_k(
            scores, indices, query_idx[not_self], hit_scores, start + hit_idx[not_self]
        )
        start = stop
    return scores, indices


def _choose_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that represents every sum of products or of bounds exactly."""
    max_abs_score = (
        abs(queries.astype(float))
        @ abs(candidates.astype(float)).max(axis=0, initial=0)
    ).max(initial=0)
    return (
        np.float32
        if max_abs_score < 2**23
        else np.float64 if max_abs_score < 2**52 else object
    )


def _find_competitive_hits(
    queries: np.ndarray, thresholds: np.ndarray, postings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair in a window that exceeds the query's threshold.

    The comparison is strict because candidates from earlier windows have smaller ids and win ties.
    """
    bounds = np.maximum(
        np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1)), 0
    )
    terms = np.argsort(bounds, axis=1)
    weights = np.take_along_axis(queries, terms, axis=1)
    # `cum_bounds[query, n]` is the maximum total contribution of the query's n lowest-bound terms.
    cum_bounds = np.cumulative_sum(
        np.take_along_axis(bounds, terms, axis=1), axis=1, include_initial=True
    )
    n_non_essential = (
        cum_bounds[:, 1:] <= _NON_ESSENTIAL_SHARE * thresholds[:, None]
    ).sum(axis=1)

    partial_scores = np.stack(
        [
            weights[i, n:] @ postings[terms[i, n:]]
            for i, n in enumerate(n_non_essential.tolist())
        ]
    )
    partial_thresholds = (
        thresholds - cum_bounds[np.arange(len(queries)), n_non_essential]
    )
    query_idx, hit_idx = np.divmod(
        np.flatnonzero(partial_scores > partial_thresholds[:, None]), postings.shape[1]
    )
    scores = partial_scores[query_idx, hit_idx]
    n_unprobed = n_non_essential[query_idx]

    active = np.flatnonzero(n_unprobed)
    while len(active):
        n_unprobed[active] -= 1
        query, n = query_idx[active], n_unprobed[active]
        scores[active] += weights[query, n] * postings[terms[query, n], hit_idx[active]]
        active = active[
            (n > 0) & (scores[active] + cum_bounds[query, n] > thresholds[query])
        ]
    is_competitive = (n_unprobed == 0) & (scores > thresholds[query_idx])
    return query_idx[is_competitive], hit_idx[is_competitive], scores[is_competitive]


def _merge_top_k(
    scores: np.ndarray,
    indices: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge hits, sorted by query and candidate index, into each query's top k. The stable sort preserves tie order."""
    k = scores.shape[1]
    columns = k + np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    padding = ((0, 0), (0, columns.max(initial=k) + 1 - k))
    scores = np.pad(scores, padding, constant_values=_EMPTY_SLOT_SCORE)
    indices = np.pad(indices, padding)
    scores[query_idx, columns], indices[query_idx, columns] = new_scores, new_indices
    top_k = np.argsort(~scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, top_k, axis=1), np.take_along_axis(
        indices, top_k, axis=1
    )
