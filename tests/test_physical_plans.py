"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from riskloom.operators.windows import velocity_1h
from riskloom.queries import evaluation, features, scoring
from tests.made_up import make_df, payment, tiny_slices


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_plan_has_one_scan_one_shuffle_two_sorts_and_no_python_udfs(plan_of):
    nodes = operators(plan_of(scoring.scored_payments))
    assert (nodes.count("Scan"), nodes.count("Exchange"), nodes.count("Sort")) == (
        1,
        1,
        2,
    )
    assert not [node for node in nodes if re.search("Python|Arrow|Pandas|Join", node)]


def test_window_query_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<seq:bigint,event_time:timestamp_ntz,user_id:bigint>"
        in plan_of(features.velocity_counts)
    )


def test_window_sums_do_not_use_sliding_frames(plan_of):
    frame_starts = re.findall(
        r"sum\(.*?specifiedwindowframe\(\w+, (\w+)", plan_of(features.model_features)
    )
    assert set(frame_starts) == {"unboundedpreceding"}


def test_skewed_user_is_repartitioned_by_slice_without_join(spark, plan_of):
    with tiny_slices(spark):
        plan = plan_of(features.model_features)
    assert re.search(
        r"hashpartitioning\(user_id#\d+L, _alone#\d+, _slice#\d+, 8\), REPARTITION",
        plan,
    )
    assert not [node for node in operators(plan) if "Join" in node]


def test_sliced_plan_scans_payments_once(spark, plan_of):
    with tiny_slices(spark):
        assert (
            len(
                re.findall(
                    r"Location: .*payments\.parquet", plan_of(scoring.scored_payments)
                )
            )
            == 1
        )


def test_score_filter_does_not_evaluate_trees_twice(plan_of, model):
    plan = plan_of(scoring.top_alerts)
    assert plan.count("if (_answer_") == sum(
        not node.is_leaf for tree in model.trees for node in tree
    )
    assert "TakeOrderedAndProject" in operators(plan)


def test_alert_threshold_is_pushed_down_to_score_log_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(model_score,0.85\)",
        plan_of(evaluation.alert_cases),
    )


def test_null_user_ids_do_not_trigger_slicing(spark, plan_of):
    payments_df = make_df(
        spark, [payment(seq, user_id=None if seq % 2 else seq) for seq in range(400)]
    )
    with tiny_slices(spark):
        assert "_slice" not in plan_of(lambda *_: velocity_1h(payments_df))
