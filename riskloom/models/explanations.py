"""Tree model explainability: per-alert feature contributions and global permutation importance."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    first,
    lead,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from riskloom.functions.values import is_labelled
from riskloom.models.forest import LEAVES, Forest, Tree
from riskloom.operators.alerts import is_alert
from riskloom.operators.features import select_model_features
from riskloom.operators.metrics import roc_area, build_score_curve
from riskloom.operators.reshape import create_literal_df, pad_groups
from riskloom.schema import ALERT_THRESHOLD, MODEL_INPUTS
from riskloom.sources.workspace import pin, row_count

_SHUFFLE_GROUP_ROWS = 2_000
_BASELINE_KEY = "none"


def explain_alerts(
    features: DataFrame, model: Forest, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Decompose each alert's margin into `base_margin` and one `contribution` per feature.

    A node's mean is the mean leaf value of all rows that pass through it. Each split on a row's decision path
    attributes the difference between the chosen child's mean and its own mean to the split feature.
    """
    scored = pin(
        model.trace(features, with_leaves=True).select("seq", "model_score", LEAVES)
    )
    tree_leaves = posexplode(LEAVES).alias("tree", "leaf")
    leaf_counts = [Counter() for _ in model.trees]
    # Safe to collect and broadcast: the counts and contributions have at most one row per model leaf.
    for tree, leaf, n_rows in (
        scored.select(tree_leaves).groupBy("tree", "leaf").count().collect()
    ):
        leaf_counts[tree][leaf] = n_rows
    contributions = [
        {
            "tree": tree_index,
            "leaf": leaf,
            **dict.fromkeys(MODEL_INPUTS, 0.0),
            **path_contributions,
        }
        for tree_index, tree in enumerate(model.trees)
        for leaf, path_contributions in _iter_path_contributions(
            tree, leaf_counts[tree_index]
        )
    ]
    sum_columns = ("base_margin", *MODEL_INPUTS)
    schema = "tree int, leaf int, " + ", ".join(
        f"{name} double" for name in sum_columns
    )
    contributions_df = broadcast(
        create_literal_df(features.sparkSession, contributions, schema)
    )
    paths = (
        scored.filter(is_alert(threshold))
        .select("seq", tree_leaves)
        .join(contributions_df, ["tree", "leaf"])
    )
    alerts = paths.groupBy("seq").agg(
        *[expr(f"sum({name}) AS {name}") for name in sum_columns]
    )
    explanations = alerts.unpivot(
        ["seq", "base_margin"], list(MODEL_INPUTS), "feature", "contribution"
    )
    return explanations.select("seq", "feature", "contribution", "base_margin")


def permutation_importance(
    features: DataFrame, model: Forest, seed: int = 0
) -> DataFrame:
    """Return, for each feature, the baseline ROC AUC and the drop in AUC when that feature is permuted.

    Labelled rows are hashed into small buckets, and each row takes the feature value of the next row in its
    bucket. This gives a random permutation without a global sort. All AUCs are exact for that permutation.
    """
    labelled = pin(
        select_model_features(features.filter(is_labelled()), keep=["seq", "is_fraud"])
    )
    key = xxhash64("seq", lit(seed))
    window = Window.partitionBy(
        pmod(key, math.ceil(row_count(labelled) / _SHUFFLE_GROUP_ROWS) or 1)
    ).orderBy(key)
    inputs = struct(*MODEL_INPUTS)
    paired = labelled.withColumn(
        "donor", coalesce(lead(inputs).over(window), first(inputs).over(window))
    )

    used_features = sorted({split.feature for split in model.questions()})
    permuted = paired.withColumn(
        "feature", explode(lit([_BASELINE_KEY, *used_features]))
    ).selectExpr(
        "feature",
        "is_fraud",
        *[
            f"if(feature = '{name}', donor.{name}, {name}) AS {name}"
            for name in used_features
        ],
    )
    curves = pad_groups(
        build_score_curve(model.trace(permuted), ["feature"]), "feature", MODEL_INPUTS
    )
    aucs = curves.groupBy("feature").agg(roc_area())
    with_baseline = aucs.selectExpr(
        "*", f"max(if(feature = '{_BASELINE_KEY}', roc_auc, NULL)) OVER () AS base_auc"
    )
    return with_baseline.filter(col("feature") != _BASELINE_KEY).selectExpr(
        "feature", "base_auc", "base_auc - coalesce(roc_auc, base_auc) AS auc_drop"
    )


def _iter_path_contributions(
    tree: Tree, leaf_counts: Mapping[int, int]
) -> Iterator[tuple[int, dict[str, float]]]:
    """Yield each visited leaf with its path's per-feature contributions, and the root mean as `base_margin`."""
    means = {}

    def compute_means(node_id: int) -> tuple[int, float]:
        node = tree[node_id]
        if node.is_leaf:
            n_rows = leaf_counts[node_id]
            value_sum = leaf_counts[node_id] * node.leaf_value
        else:
            n_rows, value_sum = map(
                sum, zip(compute_means(node.yes_child), compute_means(node.no_child))
            )
        if n_rows:
            means[node_id] = value_sum / n_rows
        return n_rows, value_sum

    def traverse(
        node_id: int, contributions: dict[str, float]
    ) -> Iterator[tuple[int, dict[str, float]]]:
        node = tree[node_id]
        if node.is_leaf:
            yield node_id, contributions
        for child in filter(means.__contains__, (node.yes_child, node.no_child)):
            contribution = (
                contributions.get(node.feature, 0.0) + means[child] - means[node_id]
            )
            yield from traverse(child, {**contributions, node.feature: contribution})

    compute_means(0)
    if means:
        yield from traverse(0, {"base_margin": means[0]})
