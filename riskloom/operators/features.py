"""Feature engineering: derive the rule score and fraud model inputs from cleaned payments."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.amounts import (
    amount_ratio,
    amount_ratio_log1p,
    is_amount_spike,
    log_amount,
)
from riskloom.functions.rules import DEFAULT_RULES, Rule
from riskloom.functions.times import DAY, HOUR, day_of_week, hour_of_day, is_weekend
from riskloom.operators.windows import (
    LOOKBACK,
    HistoryFeature,
    add_history_features,
    cumulative_count,
    window_count,
    window_distinct_count,
    window_mean,
)
from riskloom.schema import MODEL_INPUTS, NUMERIC_INPUTS, RULE_SCORE

VELOCITY_FEATURES = {
    "velocity_1h": window_count(HOUR),
    "velocity_24h": window_count(DAY),
}
MEAN_AMOUNT_FEATURES = {"avg_amount_30d": window_mean("amount", LOOKBACK)}
DEVICE_COUNT_FEATURES = {
    "unique_devices_30d": window_distinct_count("device_id", LOOKBACK)
}
# These windows are partitioned by device instead of by user.
DEVICE_ACTIVITY_FEATURES = {
    "device_velocity_1h": window_count(HOUR),
    "device_users_24h": window_distinct_count("user_id", DAY),
}


def lifetime_count_features(
    weight_col: str | None = None,
) -> Mapping[str, HistoryFeature]:
    """Return the model's two count features. Despite their names, both count the user's entire history."""
    return dict.fromkeys(("tx_count_1d", "tx_count_7d"), cumulative_count(weight_col))


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add `hour`, `dayofweek` and `is_weekend`."""
    event_time = col("event_time")
    return df.withColumns(
        {
            "hour": hour_of_day(event_time),
            "dayofweek": day_of_week(event_time),
            "is_weekend": is_weekend(event_time),
        }
    )


def add_amount_anomaly(df: DataFrame) -> DataFrame:
    """Add features comparing each amount with `avg_amount_30d`. That mean includes the current amount."""
    ratio = col("amount_over_user_avg")
    return df.withColumn(
        "amount_over_user_avg", amount_ratio("amount", "avg_amount_30d")
    ).withColumns(
        {
            "amount_over_user_avg_log1p": amount_ratio_log1p(ratio),
            "is_amount_5x_user_avg": is_amount_spike(ratio),
            "log_amount": log_amount("amount"),
        }
    )


def add_rule_score(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add a points column named after each rule, and their weighted sum as the rule score."""
    weighted_points = [col(rule.name) * rule.weight for rule in rules]
    return df.withColumns({rule.name: rule() for rule in rules}).withColumn(
        RULE_SCORE, reduce(add, weighted_points)
    )


def score_by_rules(
    payments: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add rule points and the rule score to cleaned payments, computing only the features that rules use."""
    return add_rule_score(
        add_amount_anomaly(
            add_history_features(
                payments, {**MEAN_AMOUNT_FEATURES, **VELOCITY_FEATURES}
            )
        ),
        rules,
    )


def add_features(
    payments: DataFrame,
    tiebreakers: Sequence[str] = ("seq",),
    weight_col: str | None = None,
) -> DataFrame:
    """Add all derived features and the rule score to cleaned payments, recomputing any that already exist.

    `tiebreakers` orders a user's payments that share a timestamp. `weight_col` names a column with the number
    of payments that each row represents in the lifetime counts.
    """
    history_features = {
        **lifetime_count_features(weight_col),
        **MEAN_AMOUNT_FEATURES,
        **DEVICE_COUNT_FEATURES,
        **VELOCITY_FEATURES,
    }
    with_features = add_calendar_features(
        add_amount_anomaly(
            add_history_features(payments, history_features, ties=tiebreakers)
        )
    )
    return add_rule_score(with_features).drop(*[rule.name for rule in DEFAULT_RULES])


def model_input_sql(name: str) -> str:
    """Return the SQL for a model input. Null or non-finite numbers become 0; strings are unchanged."""
    return (
        f"if(abs({name}) < double('inf'), {name}, 0)"
        if name in NUMERIC_INPUTS
        else name
    )


def select_model_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns and the 17 model inputs."""
    return df.selectExpr(
        *keep, *[f"{model_input_sql(name)} AS {name}" for name in MODEL_INPUTS]
    )
