"""Tests for model scoring, persistence, explanations and calibration."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.rules import POINT_COLUMNS
from riskloom.models.anomaly import AnomalyBaseline
from riskloom.models.calibration import apply_calibration, fit_calibration
from riskloom.models.explanations import explain_alerts, permutation_importance
from riskloom.models.forest import Forest, Node
from riskloom.models.rule_weights import fit_rule_weights
from riskloom.models.scoring import load_model, score_transactions
from riskloom.operators.cleaning import clean_payments
from riskloom.operators.features import add_features, select_model_features
from riskloom.plans.anomalies import build_behaviour_signals, rank_anomalies
from riskloom.queries.scoring import feature_importance
from riskloom.queries.tables import RUN_TIME, read_cleaned_payments
from riskloom.schema import MODEL_INPUTS
from riskloom.sources.workspace import stage
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import (
    SMALL_MODEL,
    make_df,
    make_edge_case_payments,
    payment,
    write_parquet,
)

SCORED_SCHEMA = "model_score double, is_fraud int"


@pytest.fixture(scope="module")
def features(spark):
    return stage(
        add_features(
            clean_payments(make_df(spark, make_edge_case_payments(300)), RUN_TIME)
        )
    )


def compute_expected_margins(model, features_df):
    input_rows = select_model_features(features_df, keep=["seq"]).collect()
    return {
        row.seq: brute_force.compute_margin(model.trees, row.asDict())
        for row in input_rows
    }


def test_scores_match_brute_force_tree_evaluation(features, model):
    for forest in (model, SMALL_MODEL, Forest([])):
        expected = [
            (seq, 1 / (1 + math.exp(-margin)))
            for seq, margin in compute_expected_margins(forest, features).items()
        ]
        assert_same_rows(forest.score(features).select("seq", "model_score"), expected)


def test_model_save_load_round_trip(spark, tmp_path):
    SMALL_MODEL.save(spark, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == SMALL_MODEL


def test_invalid_models_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Model not found"):
        load_model(spark, str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="not a table of"):
        load_model(spark, write_parquet(tmp_path / "payments.parquet", [payment(1)]))
    with pytest.raises(ValueError, match="is_fraud"):
        Forest(
            [
                [
                    Node("is_fraud", 0.5, yes_child=1, no_child=2),
                    Node(leaf_value=0.0),
                    Node(leaf_value=1.0),
                ]
            ]
        )


def test_scoring_accepts_spark_ml_pipeline_or_column_as_model(
    spark, features, tmp_path
):
    stages = [
        VectorAssembler(inputCols=["log_amount", "is_weekend"], outputCol="features"),
        DecisionTreeClassifier(maxDepth=1),
    ]
    training_df = select_model_features(features).withColumn("label", col("is_weekend"))
    Pipeline(stages=stages).fit(training_df).save(str(tmp_path / "model"))

    pipeline_scored_df = score_transactions(
        features, load_model(spark, str(tmp_path / "model"))
    )

    assert pipeline_scored_df.columns == [*features.columns, "model_score"]
    assert_same_rows(
        pipeline_scored_df, score_transactions(features, col("is_weekend") * 1.0)
    )


def test_feature_contributions_sum_to_margin(features, model):
    explained_df = explain_alerts(features, model, threshold=0.0)
    totals_df = explained_df.groupBy("seq").agg(
        F.sum("contribution") + F.max("base_margin")
    )
    assert_same_rows(totals_df, compute_expected_margins(model, features).items())


def test_feature_importance_approximates_repeated_permutations(
    spark, medium_data, model
):
    importances = feature_importance(spark, medium_data).collect()

    labelled_df = add_features(read_cleaned_payments(spark, medium_data)).where(
        "is_fraud IN (0, 1)"
    )
    inputs_pdf = (
        select_model_features(labelled_df, keep=["is_fraud"]).toArrow().to_pandas()
    )
    columns = {name: inputs_pdf[name].to_numpy() for name in MODEL_INPUTS}

    def predict_tree(tree, node_index, feature_arrays):
        node = tree[node_index]
        if node.is_leaf:
            return node.leaf_value
        feature_values = feature_arrays[node.feature]
        split_mask = (
            feature_values == node.category
            if node.threshold is None
            else feature_values < node.threshold
        )
        return np.where(
            split_mask,
            predict_tree(tree, node.yes_child, feature_arrays),
            predict_tree(tree, node.no_child, feature_arrays),
        )

    def compute_auc(feature_arrays):
        return brute_force.roc_auc(
            sum(predict_tree(tree, 0, feature_arrays) for tree in model.trees),
            inputs_pdf.is_fraud,
        )

    rng = np.random.default_rng(0)
    expected_base_auc = compute_auc(columns)
    assert sorted(row.feature for row in importances) == sorted(MODEL_INPUTS)
    for name, base_auc, auc_drop in importances:
        permuted_auc = np.mean(
            [
                compute_auc({**columns, name: rng.permutation(columns[name])})
                for _ in range(2)
            ]
        )
        assert base_auc == pytest.approx(expected_base_auc)
        assert auc_drop == pytest.approx(expected_base_auc - permuted_auc, abs=0.01)


def test_importance_is_zero_for_unused_features_and_null_for_single_class(features):
    auc_drops = {
        row.feature: row.auc_drop
        for row in permutation_importance(features, SMALL_MODEL).collect()
    }
    assert auc_drops["hour"] == auc_drops["country"] == 0
    single_class_importance_df = permutation_importance(
        features.where("is_fraud = 0"), SMALL_MODEL
    )
    assert_same_rows(
        single_class_importance_df, [(name, None, None) for name in MODEL_INPUTS]
    )


def test_rule_weights_handle_perfect_separation_and_single_class(spark):
    schema = ", ".join(f"{name} int" for name in (*POINT_COLUMNS, "is_fraud"))
    scored_df = make_df(
        spark, [(2, 0, 0, 0, 0, 0, 1), *[(0, 0, 0, 0, 0, 0, 0)] * 50], schema
    )
    weights = dict(fit_rule_weights(scored_df).collect())
    assert 0 < weights["typing_points"] < 10
    assert weights["geo_points"] == 0
    assert (
        fit_rule_weights(scored_df.where("is_fraud = 0")).collect()
        == fit_rule_weights(scored_df.limit(0)).collect()
        == []
    )


def test_calibration_matches_isotonic_regression(spark, tmp_path):
    rng = random.Random(0)
    scores = [rng.randrange(-2, 40) / 40 for _ in range(400)]
    rows = [(score, int(rng.random() < score)) for score in scores] + [
        (0.5, None),
        (0.7, 2),
    ]
    fitted = sorted(
        fit_calibration(
            make_df(spark, rows, SCORED_SCHEMA), str(tmp_path / "mapping")
        ).collect()
    )

    def pooled_fraud_rate(first, last):
        pooled = fitted[first : last + 1]
        return sum(row.frauds for row in pooled) / sum(row.row_count for row in pooled)

    indices = range(len(fitted))
    expected = [
        max(
            min(pooled_fraud_rate(first, last) for last in indices[i:])
            for first in indices[: i + 1]
        )
        for i in indices
    ]
    assert [row.calibrated for row in fitted] == pytest.approx(expected)
    calibrated_df = apply_calibration(
        make_df(
            spark,
            [(-9.0, None), (fitted[20].model_score, None), (9.0, None)],
            SCORED_SCHEMA,
        ),
        str(tmp_path / "mapping"),
    )
    assert [row.calibrated for row in calibrated_df.collect()] == pytest.approx(
        [expected[0], expected[20], expected[-1]]
    )


def test_outlier_ranks_first_and_missing_value_is_not_anomalous(spark, tmp_path):
    normal_payments = [
        payment(seq, user_id=seq, typing_speed=2 + seq / 50) for seq in range(100)
    ]
    payments_df = make_df(
        spark,
        [
            *normal_payments,
            payment(100, user_id=100, nav_speed=9.0, geo_distance_km=9e3),
            payment(101, user_id=None, typing_speed=math.nan),
        ],
    )
    ranked = {
        row.seq: row
        for row in rank_anomalies(
            payments_df, str(tmp_path / "usual"), RUN_TIME
        ).collect()
    }

    assert (ranked[100].anomaly_rank, ranked[100].main_signal) == (1, "geo_distance_km")
    assert (ranked[101].anomaly_score, ranked[101].main_signal) == (0, None)
    rescored_df = AnomalyBaseline.load(spark, str(tmp_path / "usual")).score(
        build_behaviour_signals(payments_df, RUN_TIME)
    )
    assert_same_rows(
        rescored_df.select("seq", "anomaly_score"),
        [(seq, row.anomaly_score) for seq, row in ranked.items()],
    )
    assert (
        rank_anomalies(
            make_df(spark, []), str(tmp_path / "nothing"), RUN_TIME
        ).collect()
        == []
    )
