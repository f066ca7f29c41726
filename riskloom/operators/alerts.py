"""Derive alerts, risk tiers and cases from model scores."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, pmod, when

from riskloom.functions.aggregates import amount_sum, fraud_share
from riskloom.functions.times import HOUR, epoch_micros, to_micros
from riskloom.functions.values import indicator, is_finite
from riskloom.operators.ordering import top_rows
from riskloom.schema import ALERT_THRESHOLD, RULE_SCORE

# Minimum score (inclusive) for each tier.
DEFAULT_TIERS = {"medium": 0.5, "high": ALERT_THRESHOLD}


def is_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Return a predicate that is true where the model score is at or above the threshold."""
    return col("model_score") >= threshold


def clean_score_log(score_log: DataFrame) -> DataFrame:
    """Drop score log rows without a finite score and deduplicate on `seq`."""
    return score_log.filter(is_finite("model_score")).dropDuplicates(["seq"])


def attach_scores(payments: DataFrame, score_log: DataFrame) -> DataFrame:
    """Left join each payment's logged `model_score`, which is null if the log has none."""
    return payments.join(
        clean_score_log(score_log).select("seq", "model_score"), "seq", "left"
    )


def logged_alerts(
    payments: DataFrame, score_log: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the payments whose logged score is at or above the threshold, with that score and `selected_flag`."""
    high_scores = clean_score_log(score_log.filter(is_alert(threshold))).select(
        "seq", "model_score"
    )
    return flag_alerts(payments.join(high_scores, "seq"), threshold)


def flag_alerts(scored_df: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add `selected_flag`: 1 where the score is at or above the threshold, otherwise 0."""
    return scored_df.withColumn("selected_flag", indicator(is_alert(threshold)))


def filter_alerts(flagged_df: DataFrame) -> DataFrame:
    """Return only the rows flagged as alerts."""
    return flagged_df.filter("selected_flag = 1")


def summarize_alerts(flagged_df: DataFrame) -> DataFrame:
    """Return a single row with the alert count and the fraud rate among labelled alerts."""
    return filter_alerts(flagged_df).agg(
        count("*").alias("alerts"), fraud_share().alias("alert_fraud_rate")
    )


def top_alerts(flagged_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` highest-scoring alerts, with the columns an analyst needs for triage."""
    display_cols = (
        "seq",
        "transaction_id",
        "user_id",
        "amount",
        "merchant_category",
        "model_score",
        RULE_SCORE,
    )
    return top_rows(
        filter_alerts(flagged_df).select(*display_cols), n, "model_score", "alert_rank"
    )


def assign_risk_tiers(
    scored_df: DataFrame,
    tiers: Mapping[str, float] = DEFAULT_TIERS,
    lowest: str = "low",
) -> DataFrame:
    """Add `tier`: the highest tier whose minimum score is met, otherwise `lowest`. Null scores get 'unscored'."""
    score = col("model_score")
    tier = when(score.isNull(), "unscored")
    for name in sorted(tiers, key=tiers.get, reverse=True):
        tier = tier.when(score >= tiers[name], name)
    return scored_df.withColumn("tier", tier.otherwise(lowest))


def sessionize_alerts(alerts: DataFrame, gap: timedelta = HOUR) -> DataFrame:
    """Sessionize each user's alerts into cases. A new case starts after more than `gap` without an alert.

    Alerts in the same time bucket of width `gap` always belong to the same case, so they are pre-aggregated.
    The window then processes at most one row per user and bucket, however many alerts the user has.
    """
    event_micros = epoch_micros("event_time")
    buckets_df = (
        alerts.dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", event_micros - pmod(event_micros, to_micros(gap)))
        .agg(
            F.min("event_time").alias("case_start"),
            F.max("event_time").alias("case_end"),
            count("*").alias("alerts"),
            F.max("model_score").alias("top_score"),
            amount_sum().alias("amount_sum"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("case_start")
    is_new_case = indicator(
        col("case_start") - lag("case_end").over(user_window) > lit(gap)
    )
    numbered_df = buckets_df.withColumn("_opens", is_new_case).withColumn(
        "_case", F.sum("_opens").over(user_window)
    )
    cases_df = numbered_df.groupBy("user_id", "_case").agg(
        F.min("case_start").alias("case_start"),
        F.max("case_end").alias("case_end"),
        F.sum("alerts").alias("alerts"),
        F.max("top_score").alias("top_score"),
        F.sum("amount_sum").alias("amount_sum"),
    )
    return cases_df.drop("_case")
