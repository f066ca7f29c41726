"""Queries on users, their devices and the graph of users linked by shared devices."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import entities
from riskloom.operators.device_graph import (
    compute_distance_to_fraud,
    find_device_sharing_rings,
)
from riskloom.plans.exports import export_user_snapshot
from riskloom.queries.tables import RUN_TIME, read_raw_payments
from riskloom.sources.workspace import make_scratch_path


def user_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return a snapshot of each user's velocity, spending and device features as of the run time."""
    return export_user_snapshot(
        read_raw_payments(spark, data_dir),
        make_scratch_path(spark, "user-snapshot"),
        RUN_TIME,
    )


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user-device pair: first and last use, payment and fraud counts, and the device's user count."""
    return entities.summarize_device_history(read_raw_payments(spark, data_dir))


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a ring, a connected component of the shared-device graph."""
    return find_device_sharing_rings(read_raw_payments(spark, data_dir))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each user to the nearest account with known fraud."""
    return compute_distance_to_fraud(read_raw_payments(spark, data_dir))
