"""Near-duplicate detection with SimHash (Charikar, 2002), using a range join on segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its 32 two-bit segments. Flipping a bit
changes one coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Short segments keep that bound tight.

Points within distance d differ in at most d coordinates. If the coordinates are split into more than d groups,
such points share a cell in at least one of the unit grids that omit d of the groups. Within a cell, candidate pairs
are filtered by Manhattan distance and then verified by Hamming distance. There are no false negatives.

Fingerprints are deduplicated before the join, skewed cells are split across tasks, and each task emits only a
spanning forest of its matches rather than all pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from riskloom.llm.batches import make_text_udf
from riskloom.llm.documents import ROW_KEY, deduplicate_by_row_key, row_key
from riskloom.operators.components import connected_components, union_edges
from riskloom.operators.joins import lookup_join
from riskloom.operators.slicing import get_shuffle_partitions
from riskloom.sources.workspace import rename_columns, row_count, stage, staging_scope

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
_EQUAL_COUNT_PROBABILITY = 3 / 8
# Shuffling and sorting a point costs about as much as comparing this many pairs.
_PAIRS_PER_POINT = 200
_POINTS_PER_TASK = 200_000
_SHINGLE_BATCH_SIZE = 2**16 - 1
_EDGE_BATCH_SIZE = 2**20
_HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the full text as a signed integer.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of `shingle_words` words, or all
    words if there are fewer, is joined with spaces and hashed with XXH64. A bit is set if it is set in more than
    half of the hashes, counting duplicates. Null texts and texts without words have fingerprint 0.
    """

    def compute_simhash_bits(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return 2 * bit_counts > len(hashes)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.packbits(
                [compute_simhash_bits(text or b"") for text in texts.to_pylist()]
            ).view(np.int64)
        )

    return make_text_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_cell_points: int = 2048,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the group's minimum `doc_id`), the two
    `ROW_KEY` columns, and `is_first`, which flags one row key per group, taken from a row with that minimum id.

    Texts without words are matched like any others. Matching uses only the text, so a duplicate id may appear in
    several groups. Null ids sort last; a group with only null ids has a null `component_id`. Other columns affect
    only the row key. `max_cell_points` controls how skewed cells are split and does not change the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < _NUM_SEGMENTS:
        raise ValueError(
            f"shingle_words must be at least 1, and max_distance from 0 to {_NUM_SEGMENTS - 1}"
        )
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    # The salt spreads even exact duplicates across tasks. Staging it keeps it stable across task retries.
    salt = monotonically_increasing_id().alias("number")
    hashed = stage(docs.select("doc_id", fingerprint_col, *row_key(docs), salt))
    with staging_scope(docs.sparkSession):
        edges = build_fingerprint_edges(
            stage(hashed.select("fingerprint").distinct()),
            max_distance,
            max_cell_points,
        )
        components = rename_columns(
            connected_components(edges), "fingerprint", "component"
        )
        members = lookup_join(hashed, components, ["fingerprint"], spread_by="number")
        members = stage(
            members.withColumn("component", coalesce("component", "fingerprint")),
            outlive_scope=True,
        )
    first = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))
    canonical = members.groupBy("component").agg(
        first["doc_id"].alias("component_id"), first["row_key"].alias("first")
    )
    grouped = lookup_join(
        members, stage(canonical), ["component"], "inner", spread_by="number"
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "component_id", *ROW_KEY, "row_key = first AS is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the minimum `doc_id` and all columns, per group from `find_near_duplicate_groups`."""
    keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select(*ROW_KEY)
        .distinct()
    )
    return deduplicate_by_row_key(docs).join(keys, ROW_KEY).select("document.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_points: int = 2048
) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect all distinct `fingerprint` values within `max_distance`."""
    n_points = row_count(fingerprints)
    grid_masks = build_grid_masks(
        max_distance, _choose_group_count(n_points, max_distance)
    )
    # Encode each popcount in unary (00, 01 or 11), so that Manhattan distance is the popcount of an XOR.
    low = f"(fingerprint & {_LOW_BITS_MASK})"
    high = f"(shiftright(fingerprint, 1) & {_LOW_BITS_MASK})"
    point = expr(f"{low} | {high} | shiftleft({low} & {high}, 1)")
    mask_array = expr(f"array({', '.join(f'{mask}L' for mask in grid_masks)})")
    with_masks = fingerprints.select("fingerprint", explode(mask_array).alias("mask"))
    cell = xxhash64("mask", point.bitwiseAND(col("mask")))
    cells = with_masks.select("fingerprint", point.alias("point"), cell.alias("cell"))

    n_parts = ceil(count("*") / max_cell_points).cast("int").alias("parts")
    skewed_cells = stage(cells.groupBy("cell").agg(n_parts).filter("parts > 2"))
    # Split skewed cells into parts and create one tile per pair of parts, so that all pairs are still compared.
    replicated = lookup_join(
        cells, skewed_cells, ["cell"], spread_by="fingerprint"
    ).selectExpr(
        "*",
        "int(pmod(xxhash64(fingerprint), parts)) AS part",
        "explode_outer(sequence(0, parts - 1)) AS partner",
    )
    tiles = replicated.filter("part IS NULL OR part != partner").selectExpr(
        "fingerprint",
        "point",
        "xxhash64(cell, least(part, partner), greatest(part, partner)) AS tile",
    )

    def find_edges(table: pa.Table) -> pa.Table:
        return _find_edges_in_tiles(table, max_distance)

    n_tasks = max(
        math.ceil(n_points * len(grid_masks) / _POINTS_PER_TASK),
        4 * get_shuffle_partitions(fingerprints.sparkSession),
    )
    return (
        tiles.withColumn("task", pmod("tile", n_tasks))
        .groupBy("task")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )


def build_grid_masks(max_distance: int, n_groups: int) -> list[int]:
    """Return one signed integer bitmask per grid, selecting the bits of a point that identify its cell."""
    group_masks = [
        sum(3 << 2 * segment for segment in range(i, _NUM_SEGMENTS, n_groups))
        for i in range(n_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _choose_group_count(n_points: int, max_distance: int) -> int:
    """Return the cheapest group count. More groups give more but finer grids; the optimum grows slowly with size."""

    def estimate_cost_per_point(n_groups: int) -> float:
        points_per_cell = n_points * _EQUAL_COUNT_PROBABILITY ** (
            _NUM_SEGMENTS * (n_groups - max_distance) / n_groups
        )
        return math.comb(n_groups, max_distance) * (
            _PAIRS_PER_POINT + points_per_cell / 2
        )

    return min(range(max_distance + 1, _NUM_SEGMENTS + 1), key=estimate_cost_per_point)


def _find_edges_in_tiles(table: pa.Table, max_distance: int) -> pa.Table:
    tiles, points, hashes = (
        table[name].to_numpy().view(np.uint64)
        for name in ("tile", "point", "fingerprint")
    )
    unique_hashes, nodes = np.unique(hashes.view(np.int64), return_inverse=True)
    roots = np.arange(len(unique_hashes))
    edge_buffer = []
    n_buffered = 0
    for pairs in _range_join(tiles, points, max_distance):
        verified = pairs[
            :, np.bitwise_count(hashes[pairs[0]] ^ hashes[pairs[1]]) <= max_distance
        ]
        if n_buffered > _EDGE_BATCH_SIZE:
            roots = union_edges(roots, np.hstack(edge_buffer))
            edge_buffer = []
            n_buffered = 0
        edge_buffer.append(nodes[verified])
        n_buffered += verified.shape[1]
    roots = union_edges(roots, np.hstack(edge_buffer))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"a": unique_hashes[roots[non_roots]], "b": unique_hashes[non_roots]}
    )


def _range_join(
    tiles: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield same-tile index pairs within Manhattan distance `max_distance`, one batch per row offset (1, 2, ...)."""
    order = np.argsort(tiles)
    tiles, points = tiles[order], points[order]
    remaining_in_tile = (
        np.searchsorted(tiles, tiles, "right") - np.arange(len(tiles)) - 1
    )
    left, offset = np.arange(len(tiles)), 0
    while len(left):
        offset += 1
        left = left[remaining_in_tile[left] >= offset]
        matches = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        yield order[np.stack([matches, matches + offset])]
