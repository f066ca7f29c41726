"""Tests for SimHash fingerprints, their range join and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    build_grid_masks,
    find_near_duplicate_groups,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.made_up import make_df


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def brute_force_simhash_groups(rows):
    fingerprints = [simhash(row[1]) for row in rows]
    components = find_connected_components(fingerprints, find_near_pairs(fingerprints))
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (row[0], value, min_doc_ids.get(components[value]))
        for row, value in zip(rows, fingerprints)
    ]


def make_rows_with_near_duplicates():
    original = prose("original", 3000)
    near_duplicates = [
        original,
        original.upper(),
        original + " more",
        "less " + original[200:],
    ]
    return make_edge_case_rows(70_000) + [
        (200 - i, text, None, "copies") for i, text in enumerate(near_duplicates)
    ]


@pytest.mark.parametrize(
    ("distance", "max_cell_points"), [(4, 2048), (4, 10), (0, 2048), (7, 40)]
)
def test_edges_produce_same_components_as_brute_force(spark, distance, max_cell_points):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints += [
        flip_random_bits(value, distance + i % 2)
        for i, value in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[5], rng.randint(1, 4)) for _ in range(300)
    ]
    # These two have the same popcounts, so they map to the same grid point, but they differ in every bit.
    fingerprints = {*fingerprints, 0x5555555555555555, 0xAAAAAAAAAAAAAAAA}
    signed_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in build_fingerprint_edges(
            signed_df, distance, max_cell_points
        ).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_does_not_produce_all_pairs(spark):
    cluster_rows = [(1 << low | 1 << high,) for low, high in combinations(range(63), 2)]
    edges = build_fingerprint_edges(
        make_df(spark, cluster_rows, "fingerprint bigint"), 4
    ).collect()
    assert len(
        set(find_connected_components([row[0] for row in cluster_rows], edges).values())
    ) == 1 and len(edges) < 5 * len(cluster_rows)


@pytest.mark.parametrize("groups", [5, 6, 9])
def test_any_four_segments_are_excluded_by_some_grid_mask(groups):
    masks = build_grid_masks(4, groups)
    for segments in combinations(range(32), 4):
        changed_bits = sum(3 << 2 * segment for segment in segments)
        assert any(mask & changed_bits == 0 for mask in masks)


def test_groups_match_brute_force_on_edge_cases(spark, whole_or_sliced):
    rows = make_rows_with_near_duplicates()
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "component")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        brute_force_simhash_groups(rows),
    )
    assert (
        len({row.component_id for row in actual if row.doc_id in (198, 199, 200)}) == 1
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (3, prose(1), "xa", "a"),
        (1, prose(1), None, "b"),
        (None, prose(1), "xa", "c"),
    ]
    rows.append((None, prose(2), None, None))
    rows += [
        rows[1],
        rows[3],
        (7, None, None, None),
        (8, " ", None, None),
        (1, prose(3), "xa", "d"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "copy", "row_key", "is_first"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        [row[:4] for row in deduplicated_df.collect()],
        [rows[1], rows[3], rows[6], rows[8]],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_stored_documents(spark, small_data):
    rows = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_simhash_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, small_data), expected)
