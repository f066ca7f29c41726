"""Gradient-boosted trees, stored as a table and evaluated as a single SQL expression.

The table has one row per tree: `tree_id` and its `nodes`, root first. A numeric split takes `yes_child` if
the feature is strictly below `threshold`; a categorical split takes it if the feature equals `category` or
is in `categories`. Categorical features therefore need no separate encoder, and null or unseen categories
always take `no_child`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, posexplode

from riskloom.functions.values import double_sql
from riskloom.operators.features import model_input_sql
from riskloom.operators.reshape import create_literal_df
from riskloom.schema import MODEL_INPUTS
from riskloom.sources.sinks import write_table

MARGIN, LEAVES = "_margin", "_leaves"
_SCORE_SQL = f"1 / (1 + exp(-{MARGIN}))"
TREE_SCHEMA = (
    "tree_id bigint, nodes array<struct<feature string, threshold double, category string,"
    " yes_child int, no_child int, leaf_value double, categories array<string>>>"
)
# Far above any real model's size. Guards against collecting a large table to the driver if the path is wrong.
_MAX_TREES = 100_000


class SplitCondition(NamedTuple):
    """The predicate that a split evaluates on one feature."""

    feature: str
    threshold: float | None
    categories: tuple[str, ...]

    def sql(self) -> str:
        """Return the condition as a SQL predicate that is never null."""
        if self.threshold is not None:
            return f"({model_input_sql(self.feature)} < {double_sql(self.threshold)}) <=> true"
        literals = ", ".join(
            f"string(X'{category.encode().hex()}')" for category in self.categories
        )
        return f"({self.feature} IN ({literals})) <=> true"


class Node(NamedTuple):
    """A split node, or a leaf if only `leaf_value` is set. Children are node indices in the same tree."""

    feature: str | None = None
    threshold: float | None = None
    category: str | None = None
    yes_child: int | None = None
    no_child: int | None = None
    leaf_value: float | None = None
    categories: Sequence[str] | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def question(self) -> SplitCondition:
        categories = self.categories or (
            [] if self.category is None else [self.category]
        )
        return SplitCondition(self.feature, self.threshold, tuple(categories))


Tree = Sequence[Node]


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose margin (the log-odds of fraud) is the sum of one leaf value per tree."""

    trees: Sequence[Tree]

    def __post_init__(self) -> None:
        unknown_features = {condition.feature for condition in self.questions()} - set(
            MODEL_INPUTS
        )
        if unknown_features:
            raise ValueError(
                f"The model splits on unknown inputs: {', '.join(sorted(unknown_features))}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from `path`."""
        rows = (
            spark.read.schema(TREE_SCHEMA)
            .parquet(path)
            .orderBy("tree_id")
            .take(_MAX_TREES + 1)
        )
        if len(rows) > _MAX_TREES or not all(row.nodes for row in rows):
            raise ValueError(f"{path} is not a table of up to {_MAX_TREES} trees")
        return cls([[Node(*node) for node in row.nodes] for row in rows])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, overwriting any existing one."""
        rows = [
            {"tree_id": tree_id, "nodes": [node._asdict() for node in tree]}
            for tree_id, tree in enumerate(self.trees)
        ]
        write_table(create_literal_df(spark, rows, TREE_SCHEMA), path)

    def questions(self) -> dict[SplitCondition, str]:
        """Map each distinct split condition to the name of the boolean column that holds its result."""
        conditions = dict.fromkeys(
            node.question for tree in self.trees for node in tree if not node.is_leaf
        )
        return {
            condition: f"_answer_{index}" for index, condition in enumerate(conditions)
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability as `model_score`. `df` must contain the model inputs."""
        return self.trace(df).drop(MARGIN)

    def trace(self, df: DataFrame, with_leaves: bool = False) -> DataFrame:
        """Add `model_score` and `MARGIN`, plus `LEAVES` (the leaf index in each tree) if `with_leaves` is set."""
        condition_cols = self.questions()
        outputs = {MARGIN: _margin_sql(self.trees, condition_cols)}
        if with_leaves:
            leaf_exprs = [
                _traversal_sql(tree, condition_cols, lambda index, _: str(index))
                for tree in self.trees
            ]
            outputs[LEAVES] = f"CAST(array({', '.join(leaf_exprs)}) AS array<int>)"
        return _add_tree_outputs(df, condition_cols, outputs).withColumn(
            "model_score", expr(_SCORE_SQL)
        )


def score_with_models(
    models: Sequence[Forest], df: DataFrame, index_col: str
) -> DataFrame:
    """Score with several models in one scan. Each row is returned once per model, with its index in `index_col`."""
    condition_cols = Forest(
        [tree for model in models for tree in model.trees]
    ).questions()
    margins = {
        f"{MARGIN}_{index}": _margin_sql(model.trees, condition_cols)
        for index, model in enumerate(models)
    }
    exploded_df = _add_tree_outputs(df, condition_cols, margins).select(
        "*", posexplode(array(*margins)).alias(index_col, MARGIN)
    )
    return exploded_df.withColumn("model_score", expr(_SCORE_SQL)).drop(
        MARGIN, *margins
    )


def _add_tree_outputs(
    df: DataFrame,
    condition_cols: Mapping[SplitCondition, str],
    outputs: Mapping[str, str],
) -> DataFrame:
    # Evaluate each condition once per row, no matter how many splits share it.
    evaluated_df = df.selectExpr(
        "*",
        *[f"{condition.sql()} AS {name}" for condition, name in condition_cols.items()],
    )
    return _add_large_expressions(evaluated_df, outputs).drop(*condition_cols.values())


def _margin_sql(
    trees: Sequence[Tree], condition_cols: Mapping[SplitCondition, str]
) -> str:
    return _sum_sql(
        [
            _traversal_sql(
                tree, condition_cols, lambda _, leaf: double_sql(leaf.leaf_value)
            )
            for tree in trees
        ]
    )


def _traversal_sql(
    tree: Tree,
    condition_cols: Mapping[SplitCondition, str],
    leaf_sql: Callable[[int, Node], str],
    node_index: int = 0,
) -> str:
    """Build SQL that traverses a tree using the condition columns, with `leaf_sql(index, node)` at each leaf."""
    node = tree[node_index]
    if node.is_leaf:
        return leaf_sql(node_index, node)
    yes_sql, no_sql = (
        _traversal_sql(tree, condition_cols, leaf_sql, child)
        for child in (node.yes_child, node.no_child)
    )
    return f"if({condition_cols[node.question]}, {yes_sql}, {no_sql})"


def _sum_sql(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms pairwise, keeping the expression tree shallow for any number of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})"


def _add_large_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add columns whose SQL has hundreds of branches, bypassing whole-stage codegen for speed.

    Whole-stage codegen would put all branches in one method, too large for the JVM to JIT-compile and
    therefore about ten times slower. The higher-order `transform` makes Spark fall back to regular expression
    codegen for this projection, which emits small methods. Unpacking the result with a generator stops the
    optimizer from inlining the branches into downstream filters.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    packed_df = df.selectExpr(
        "*",
        f"array(struct({fields}, transform(array(0), x -> x) AS _unused)) AS _packed",
    )
    return packed_df.selectExpr("*", "inline_outer(_packed)").drop("_packed", "_unused")
