"""Pearson correlation matrix over many columns, with pairwise deletion of missing values.

MLlib's correlation matrix does not support pairwise deletion, and hundreds of SQL `corr` aggregates generate
more code than the JVM will compile. Each partition is therefore reduced to its moments with NumPy, and Spark
merges the results. Central moments avoid precision loss on large values and give a constant column exactly
zero variance.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from riskloom.functions.values import quoted
from riskloom.operators.reshape import pad_groups

_MOMENTS_SCHEMA = "pair int, rows double, mean_a double, mean_b double, squares_a double, squares_b double, products double"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `pair_count` and `correlation` for each ordered pair of columns.

    The correlation is null if either column is constant over the rows where both have a value.
    """
    num_cols = len(columns)
    numeric_df = df.selectExpr(
        *[
            f"double({quoted(name)}) AS column_{index}"
            for index, name in enumerate(columns)
        ]
    )
    moments_df = numeric_df.mapInArrow(_make_moment_reducer(num_cols), _MOMENTS_SCHEMA)

    # Centre on one partition's mean so that the offsets are small, and exactly 0 for a constant column.
    offsets = [
        f"mean_{side} - max_by(mean_{side}, rows) OVER (PARTITION BY pair) AS offset_{side}"
        for side in "ab"
    ]
    centred_df = pad_groups(moments_df, "pair", range(num_cols * num_cols)).selectExpr(
        "*", *offsets
    )

    def merge_moments(moment_col: str, left: str, right: str) -> str:
        correction = f"try_divide(sum(rows * offset_{left}) * sum(rows * offset_{right}), sum(rows))"
        return f"(sum({moment_col} + rows * (offset_{left} * offset_{right})) - {correction})"

    denominator = f"sqrt({merge_moments('squares_a', 'a', 'a')}) * sqrt({merge_moments('squares_b', 'b', 'b')})"
    pairs_df = centred_df.groupBy("pair").agg(
        expr("bigint(coalesce(sum(rows), 0)) AS pair_count"),
        expr(
            f"try_divide({merge_moments('products', 'a', 'b')}, {denominator}) AS ratio"
        ),
    )
    column_names = lit(list(columns))
    return pairs_df.select(
        get(column_names, expr(f"int(pair DIV {num_cols})")).alias("column_a"),
        get(column_names, expr(f"pair % {num_cols}")).alias("column_b"),
        "pair_count",
        expr("if(abs(ratio) > 1, sign(ratio), ratio) AS correlation"),
    )


def _make_moment_reducer(
    num_cols: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that reduces a partition to one `_MOMENTS_SCHEMA` row per column pair present in it."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] of each matrix is a statistic of column a over the rows where both a and b have a value.
        counts, means, squares, products = np.zeros((4, num_cols, num_cols))
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            validity_masks = np.packbits(np.isfinite(values), axis=1)
            sort_order = np.lexsort(validity_masks.T)
            boundaries = (
                np.flatnonzero(np.diff(validity_masks[sort_order], axis=0).any(axis=1))
                + 1
            )
            # Rows with the same validity mask contribute to the same pairs, so one matrix product covers them all.
            for block in filter(len, np.split(values[sort_order], boundaries)):
                is_valid = np.isfinite(block[0])
                block = np.where(is_valid, block, 0.0)
                block_mean = block[0] + (block - block[0]).mean(axis=0)
                deviations = block - block_mean
                block_products = deviations.T @ deviations

                block_counts = len(block) * np.outer(is_valid, is_valid)
                block_weight = block_counts / np.maximum(counts + block_counts, 1)
                delta = block_mean[:, None] - means
                squares += (
                    np.diag(block_products)[:, None] * is_valid
                    + counts * block_weight * delta * delta
                )
                products += block_products + counts * block_weight * (delta * delta.T)
                means += block_weight * delta
                counts += block_counts
        pair_ids = np.flatnonzero(counts)
        matrices = (counts, means, means.T, squares, squares.T, products)
        field_names = [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
        yield pa.record_batch(
            [
                pair_ids.astype(np.int32),
                *[matrix.ravel()[pair_ids] for matrix in matrices],
            ],
            field_names,
        )

    return reduce_partition
