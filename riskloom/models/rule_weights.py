"""Learning how much each rule should count, by ridge logistic regression on its points."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from riskloom.functions.aggregates import fraud_count
from riskloom.functions.rules import DEFAULT_RULES, Rule
from riskloom.functions.values import is_labelled
from riskloom.operators.reshape import create_literal_df

_MAX_STEPS = 100
_TOLERANCE = 1e-12


def fit_rule_weights(
    scored: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, penalty: float = 0.0005
) -> DataFrame:
    """One row per `term`, the intercept and each rule, with its `weight`; no rows unless both classes occur.

    The weights minimise the mean log loss plus `penalty` times the sum of the squared rule weights. Points
    take so few values that one pass reduces any table to a few hundred combinations (486 for the default
    rules), on which the fit is exact and needs no further job.
    """
    names = [rule.name for rule in rules]
    combinations = (
        scored.filter(is_labelled()).groupBy(*names).agg(count("*"), fraud_count())
    )
    cells = np.array(sorted(combinations.collect()), dtype=float).reshape(
        -1, len(names) + 2
    )
    points = cells[:, :-2]
    rows = cells[:, -2]
    frauds = cells[:, -1]
    weights = (
        _minimize_loss(points, rows, frauds, penalty)
        if 0 < frauds.sum() < rows.sum()
        else []
    )
    terms = [
        {"term": term, "weight": weight}
        for term, weight in zip(["intercept", *names], weights)
    ]
    return create_literal_df(scored.sparkSession, terms, "term string, weight double")


def _minimize_loss(
    points: np.ndarray, rows: np.ndarray, frauds: np.ndarray, penalty: float
) -> list[float]:
    """Newton's method, halving any step that would raise the loss."""
    design = np.column_stack([np.ones(len(rows)), points])
    ridge = np.r_[0.0, np.full(points.shape[1], penalty)]
    row_shares = rows / rows.sum()
    fraud_shares = frauds / rows.sum()

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            row_shares @ np.logaddexp(0, margins)
            - fraud_shares @ margins
            + ridge @ weights**2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        chances = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = (
            design.T @ (row_shares * chances - fraud_shares) + 2 * ridge * weights
        )
        curvature = (
            design.T * (row_shares * chances * (1 - chances))
        ) @ design + 2 * np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        while loss(weights - step) > loss(weights) + _TOLERANCE:
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights.tolist()
