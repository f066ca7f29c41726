"""Isotonic calibration of model scores to observed fraud probabilities."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from riskloom.operators.metrics import count_by_score
from riskloom.sources.sinks import check_safe_to_overwrite
from riskloom.sources.workspace import pin, row_count


def fit_calibration(scored: DataFrame, path: str) -> DataFrame:
    """Fit an isotonic regression on labelled scores and save the model to `path`.

    Returns one row per distinct score with its `row_count`, `frauds` and `calibrated` value. If there are no
    labelled rows, fitting is skipped and any previously saved model is left unchanged.
    """
    counts = pin(
        count_by_score(scored).selectExpr(
            "model_score", "frauds + others AS row_count", "frauds"
        )
    )
    if row_count(counts) == 0:
        return counts.withColumn("calibrated", lit(None).cast("double"))
    regression = IsotonicRegression(
        featuresCol="model_score",
        labelCol="fraud_rate",
        weightCol="row_count",
        predictionCol="calibrated",
    )
    model = regression.fit(counts.withColumn("fraud_rate", expr("frauds / row_count")))
    check_safe_to_overwrite(scored.sparkSession, path, ("data", "metadata"))
    model.write().overwrite().save(path)
    return model.transform(counts)


def apply_calibration(scored: DataFrame, path: str) -> DataFrame:
    """Add `calibrated` to rows with a finite score, interpolating between the fitted scores."""
    return IsotonicRegressionModel.load(path).transform(scored)
