"""Load a fraud model and score payments with it."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from riskloom.models.forest import Forest
from riskloom.operators.alerts import flag_alerts
from riskloom.operators.features import add_features, select_model_features
from riskloom.schema import ALERT_THRESHOLD, DERIVED_COLUMNS
from riskloom.sources.files import exists

Model = Forest | Transformer | Column


def load_model(spark: SparkSession, path: str) -> Forest | PipelineModel:
    """Load a table of boosted trees, or a saved Spark ML pipeline that takes the 17 model inputs."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Model not found: {path}")
    return (
        PipelineModel.load(path)
        if exists(spark, f"{path}/stages")
        else Forest.load(spark, path)
    )


def score_transactions(features_df: DataFrame, model: Model) -> DataFrame:
    """Add the fraud probability as `model_score`. `model` may also be a column expression that computes it."""
    if isinstance(model, Forest):
        return model.score(features_df)
    if isinstance(model, Column):
        return features_df.withColumn("model_score", model)
    input_df = select_model_features(
        features_df.withColumn("_payment", struct("*")), keep=["_payment"]
    )
    scored_df = model.transform(input_df).select(
        "_payment.*", vector_to_array(col("probability"))[1].alias("_score")
    )
    return scored_df.withColumn("model_score", col("_score")).drop("_score")


def score_payments(
    payments: DataFrame,
    model: Model,
    threshold: float = ALERT_THRESHOLD,
    tiebreakers: Sequence[str] = ("seq",),
    weight_col: str | None = None,
) -> DataFrame:
    """Add all 16 derived columns to cleaned payments: features, rule score, model score and alert flag.

    `tiebreakers` and `weight_col` are passed through to `add_features`.
    """
    flagged_df = flag_alerts(
        score_transactions(add_features(payments, tiebreakers, weight_col), model),
        threshold,
    )
    return flagged_df.selectExpr(
        f"* EXCEPT ({', '.join(DERIVED_COLUMNS)})", *DERIVED_COLUMNS
    )
