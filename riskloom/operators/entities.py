"""Per-user and per-device aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from riskloom.functions.aggregates import amount_sum, fraud_count
from riskloom.functions.times import DAY, timestamp_lit
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import add_cumulative_sums
from riskloom.operators.windows import LOOKBACK
from riskloom.schema import ENTITY_IDS
from riskloom.sources.workspace import pin


def compute_user_baselines(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each user's transaction counts, mean amount and distinct device count over windows ending at `as_of`.

    Payments with a null user or timestamp, and payments after `as_of`, are excluded.
    """
    event_time = col("event_time")
    lookback_start = timestamp_lit(as_of - LOOKBACK)
    in_lookback = event_time > lookback_start
    history = payments.filter(
        col("user_id").isNotNull() & (event_time <= timestamp_lit(as_of))
    )
    return history.groupBy("user_id").agg(
        count("*").alias("tx_count"),
        F.max(event_time).alias("last_event_time"),
        count_if(event_time > timestamp_lit(as_of - DAY)).alias("tx_count_24h"),
        count_if(in_lookback).alias("tx_count_30d"),
        (amount_sum(in_lookback) / greatest(count_if(in_lookback), lit(1))).alias(
            "avg_amount_30d"
        ),
        count_distinct(when(event_time >= lookback_start, col("device_id"))).alias(
            "unique_devices_30d"
        ),
    )


def summarize_device_history(payments: DataFrame) -> DataFrame:
    """Return usage statistics per user and device, with the device's first-seen rank for that user and its user count."""
    user_devices = pin(
        payments.dropna(subset=list(ENTITY_IDS))
        .groupBy(*ENTITY_IDS)
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("row_count"),
            fraud_count().alias("frauds"),
        )
    )
    shared_devices = (
        user_devices.groupBy("device_id")
        .agg(count("*").alias("device_users"))
        .filter("device_users > 1")
    )
    enriched = lookup_join(
        user_devices, shared_devices, ["device_id"], spread_by="user_id"
    ).withColumn("undated", isnull("first_seen"))
    return add_cumulative_sums(
        pin(enriched), ["undated", "first_seen", "device_id"], by=["user_id"]
    ).selectExpr(
        *ENTITY_IDS,
        "place AS device_no",
        "first_seen",
        "last_seen",
        "row_count",
        "frauds",
        "coalesce(device_users, 1) AS device_users",
    )
