"""Low-cost approximate queries with bounded error, for frequent checks on very large inputs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import sketches
from riskloom.operators.cleaning import clean_for_profiling
from riskloom.queries.tables import read_logged_scores, read_raw_payments
from riskloom.schema import MEASURES


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and device counts per day, per month and overall."""
    return sketches.distinct_entities_by_period(read_raw_payments(spark, data_dir))


def approx_rolling_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trailing 30-day distinct device count per user and day."""
    return sketches.rolling_devices_by_day(read_raw_payments(spark, data_dir))


def approx_quantiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of amount, typing speed, navigation speed and distance by fraud label."""
    return sketches.quantiles_by_label(
        clean_for_profiling(read_raw_payments(spark, data_dir)), MEASURES
    )


def approx_top_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the threshold for the top 1% of logged scores, and the alerts it would raise."""
    return sketches.estimate_top_threshold(read_logged_scores(spark, data_dir))


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and PR AUC for the logged scores."""
    return sketches.compute_binned_auc_metrics(read_logged_scores(spark, data_dir))


def approx_busiest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and devices that account for more than 0.1% of all payments."""
    return sketches.find_heavy_hitters(read_raw_payments(spark, data_dir))
