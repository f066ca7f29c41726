"""Test MaxScore top-k search against a brute-force reference."""

import math
import random

import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.top_k_search import quantize, top_k_search
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import with_conflicting_columns
from tests.made_up import make_df

VECTOR_SCHEMA = "vec_id bigint, weights array<bigint>"
VECTOR_GENERATORS = {
    "dense": lambda rng: [rng.randint(-30, 30) for _ in range(24)],
    "sparse": lambda rng: [rng.choice((0, 0, 0, 0, 1, 2, 50)) for _ in range(24)],
    "tied": lambda rng: (
        [1, 1, -1] if rng.random() < 0.4 else [rng.randint(-1, 1) for _ in range(3)]
    ),
    "ragged": lambda rng: [
        rng.randint(-(10**6), 10**6) for _ in range(rng.randrange(6))
    ],
    "huge": lambda rng: [
        rng.choice((-1, 1)) * 10**9 + rng.randrange(3) for _ in range(4)
    ],
}


def brute_force_top_k(query_vectors, candidates, k):
    rows = []
    for query_id, query in query_vectors:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
        ]
        top_k = sorted(pair for pair in neg_scores if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("kind", VECTOR_GENERATORS)
def test_search_matches_brute_force(spark, kind):
    rng = random.Random(kind)
    rows = [
        (vec_id, VECTOR_GENERATORS[kind](rng))
        for vec_id in rng.sample(range(-2000, 2000), 1500)
    ]
    candidates_df = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "key", "shard", "block", "score"
    )
    result_df = top_k_search(
        make_df(spark, rows[:40], VECTOR_SCHEMA),
        candidates_df,
        k=7,
        shard_rows=600,
        block_rows=25,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:40], rows, 7))


def test_handles_nulls_duplicates_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (1, [-3, 0]), (2, [-1, -1]), (2, [-1, -1]), (3, [0, 0])]
    vectors_df = make_df(
        spark, [*valid_rows, (None, [1, 1]), (4, None), (5, [1, None])], VECTOR_SCHEMA
    )
    result_df = top_k_search(vectors_df, vectors_df, k=20, shard_rows=1, block_rows=1)
    assert_same_rows(
        result_df, brute_force_top_k(valid_rows[:3] + valid_rows[4:], valid_rows, 20)
    )


def test_scores_saturate_on_overflow(spark):
    vectors_df = make_df(spark, [(1, [2**62, 2**62]), (2, [2**62, 1])], VECTOR_SCHEMA)
    assert_same_rows(
        top_k_search(vectors_df, vectors_df),
        [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)],
    )


def test_empty_queries_or_candidates(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        top_k_search(empty_df, single_row_df).collect()
        == top_k_search(single_row_df, empty_df).collect()
        == []
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = enumerate(
        [[0.5, -0.001, 0.02], [], None, [0.1, None], [math.nan], [0.1, -math.inf]]
    )
    assert_same_rows(
        quantize(make_df(spark, rows, "vec_id bigint, embedding array<float>")),
        [(0, [32, -1, 1]), (1, [])],
    )


def test_nearest_vectors_query_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_data),
        queries_sql.NEAREST_VECTORS,
        medium_data,
    )
