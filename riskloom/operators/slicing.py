"""Skew handling: split oversized groups into ordered slices so that no task processes an entire group.

A guest-checkout account, a fallback score or a missing timestamp can put a third of a table under one
key. `plan_slices` detects such skewed groups from a sample and picks range boundaries along their sort order.
Boundaries only affect load balancing: every operator returns the same result for any choice of boundaries.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from riskloom.functions.values import column, quoted
from riskloom.sources.workspace import pin, row_count

SLICE_COL = "_slice"
MIN_SLICE_ROWS_CONF = "spark.riskloom.minSliceRows"

# Below this size, the overhead of the extra slicing stages outweighs the time to process a slice.
_MIN_SLICE_ROWS = 100_000
# Several slices per shuffle partition let hash partitioning distribute them evenly.
_SLICES_PER_PARTITION = 4
# Caps the sample size, the number of boundaries and every per-slice table, regardless of input size.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32
# A group is skewed if it fills more than this many slices.
_SKEW_THRESHOLD_SLICES = 2
# More boundaries than this would bloat the plan as literals, so they are read through a scalar subquery.
_MAX_INLINE_BOUNDARIES = 200

# Preserve microsecond precision when timestamps are serialized to JSON.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicePlan:
    """The slice boundaries for the skewed groups of a table.

    A point is a row's sort key: a struct of `group` (the value of the SQL expression `group_hash`) and the
    `order` columns. `cuts` is the sorted array of boundary points, and `cuts_per_group` maps each skewed
    group to its number of boundaries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    group_hash: str
    point_type: StructType
    cuts: Column
    cuts_per_group: Mapping[int, int]

    @property
    def most_per_group(self) -> int:
        """The number of slices in the largest group."""
        return 1 + max(self.cuts_per_group.values())

    def is_busy(self) -> Column:
        """Return a predicate that is true for rows in skewed groups."""
        return F.expr(
            f"{self.group_hash} IN ({', '.join(f'{group}L' for group in self.cuts_per_group)})"
        )

    def assign(
        self,
        df: DataFrame,
        first_at: str | None = None,
        bounds: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Add `SLICE_COL`, which is null for non-skewed groups and non-decreasing in sort order within skewed ones.

        With `first_at`, a row is placed before all rows whose first sort column equals that SQL expression.
        With `bounds`, two more columns with those names hold the first sort column of the slice's lower and
        upper boundaries, or null where the group has no such boundary.
        """
        sort_exprs = [quoted(name) for name in self.order]
        if first_at is not None:
            sort_exprs = [first_at, *["NULL"] * (len(sort_exprs) - 1)]
        point_expr = when(
            self.is_busy(),
            F.expr(_point(self.group_hash, sort_exprs)).cast(self.point_type),
        )

        # Binary search for the number of boundaries at or before the row, with one column per step.
        search_cols = {"_point": point_expr}
        point = col("_point")
        slice_index = lit(0)
        for bit in reversed(range(sum(self.cuts_per_group.values()).bit_length())):
            candidate = slice_index.bitwiseOR(1 << bit)
            search_cols[f"_passed_{bit}"] = when(
                try_element_at(self.cuts, candidate) <= point, candidate
            ).otherwise(slice_index)
            slice_index = col(f"_passed_{bit}")
        output_cols = {SLICE_COL: when(point.isNotNull(), slice_index)}
        for name, boundary in zip(
            bounds or (), (get(self.cuts, slice_index - 1), get(self.cuts, slice_index))
        ):
            output_cols[name] = when(
                boundary["group"] == point["group"], boundary["sort_0"]
            )
        return df.select(
            "*",
            *[
                expr.alias(name)
                for name, expr in {**search_cols, **output_cols}.items()
            ],
        ).drop(*search_cols)


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    shifts: Sequence[int] = (),
    rows: int | None = None,
) -> SlicePlan | None:
    """Detect skewed groups by `keys` and pick boundaries in ascending `order`. Return None if there is no skew.

    This counts `df` unless `rows` is given, and samples it unless it is small, so `df` should be cheap to read.
    `shifts` lists offsets along the first sort column at which a row causes additional work; every boundary is
    repeated at each offset.
    """
    rows = row_count(df) if rows is None else rows
    slice_size = get_target_slice_rows(df.sparkSession, rows)
    if rows <= _SKEW_THRESHOLD_SLICES * slice_size:
        return None

    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    group_hash = _group_hash_sql(df, keys)
    group_window = Window.partitionBy(F.expr(group_hash)).orderBy(*order)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries_df = (
        df.select(*keys, *order)
        .sample(samples_per_slice / slice_size, seed=0)
        .withColumns(
            {
                "_place": row_number().over(group_window),
                "_sampled": count("*").over(full_window),
            }
        )
        .filter(
            f"_sampled > {_SKEW_THRESHOLD_SLICES * samples_per_slice} AND _place % {samples_per_slice} = 0"
        )
    )
    if shifts:
        boundaries_df = boundaries_df.withColumn(
            order[0],
            explode(array(*[column(order[0]) + shift for shift in (0, *shifts)])),
        )
    points_df = boundaries_df.selectExpr(
        f"{_point(group_hash, [quoted(name) for name in order])} AS point"
    )
    boundaries = sorted(
        set(points_df.select("point.group", to_json("point", JSON_OPTIONS)).collect())
    )
    if not boundaries:
        return None
    groups, json_points = zip(*boundaries)
    point_type = points_df.schema["point"].dataType.toNullable()
    return SlicePlan(
        keys,
        order,
        group_hash,
        point_type,
        _build_boundary_array(df.sparkSession, json_points, point_type),
        Counter(groups),
    )


def get_target_slice_rows(spark: SparkSession, num_rows: int) -> int:
    """Return the target number of rows per slice for a table of `num_rows` rows."""
    num_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    return max(
        int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(_MIN_SLICE_ROWS))),
        math.ceil(num_rows / num_slices),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _build_boundary_array(
    spark: SparkSession, json_points: Sequence[str], point_type: StructType
) -> Column:
    boundaries = sort_array(
        from_json(
            lit(f"[{','.join(json_points)}]"), ArrayType(point_type), JSON_OPTIONS
        )
    )
    if len(json_points) <= _MAX_INLINE_BOUNDARIES:
        return boundaries
    return pin(spark.range(0, 1, 1, 1).select(boundaries.alias("cuts"))).scalar()


def _group_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys. The casts keep the hash consistent across tables with different key types."""
    cast_keys = [
        f"try_cast({quoted(key)} AS {df.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    return f"xxhash64({', '.join(cast_keys)})" if keys else "0L"


def _point(group_hash: str, sort_exprs: Sequence[str]) -> str:
    fields = ", ".join(f"{sql} AS sort_{index}" for index, sql in enumerate(sort_exprs))
    return f"struct({group_hash} AS group, {fields})"
