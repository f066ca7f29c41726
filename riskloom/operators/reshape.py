"""DataFrame reshaping helpers shared by the reports."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, inline, lit
from pyspark.sql.types import StructType

from riskloom.functions.values import is_finite, quoted


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    union_df = stack(*dfs)
    return union_df.selectExpr(
        *[f"max({name}) AS {name}" for name in map(quoted, union_df.columns)]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def literal_struct_array(rows: Sequence[Mapping], schema: str) -> Column:
    """Build a literal array of structs in a single call, regardless of its length."""
    return from_json(
        lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Embed a small table, such as a fitted model, as a literal in the plan. Reading it needs no Python workers."""
    return spark.range(0, 1, 1, 1).select(inline(literal_struct_array(rows, schema)))


def pad_groups(df: DataFrame, key_col: str, key_values: Sequence) -> DataFrame:
    """Append a null-filled row for each key value, so that groups without data still appear after aggregation."""
    spark = df.sparkSession
    if isinstance(key_values, range):
        keys_df = spark.range(
            key_values.start, key_values.stop, key_values.step, 1
        ).selectExpr(f"int(id) AS {key_col}")
    else:
        keys_df = spark.range(0, 1, 1, 1).select(
            explode(lit(list(key_values))).alias(key_col)
        )
    return stack(df, keys_df)


def unpivot_numeric(
    df: DataFrame,
    value_cols: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot numeric `value_cols` to one row per finite `value`, with `id_cols` and the source column in `name`."""
    double_cols = [
        expr(f"double({col_name}) AS {col_name}")
        for col_name in map(quoted, value_cols)
    ]
    return df.unpivot(list(id_cols), double_cols, name, "value").filter(
        is_finite("value")
    )
