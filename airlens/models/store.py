"""Save and load fitted models. Each fit creates a new version, and earlier versions are retained."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from airlens.sources.folders import Folder

log = logging.getLogger(__name__)


def feature_array(features: Sequence[Column]) -> Column:
    """Build the ``features`` array column. Nulls are imputed with zero, which is each feature's neutral value."""
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    ).alias("features")


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def fit_and_save(estimator: Estimator, train_df: DataFrame, model_dir: Folder) -> None:
    """Fit the estimator on ``features`` and ``label`` and save the model. Skip both if there are no labelled rows."""
    train_df = train_df.select("features", col("label").cast("double")).dropna(
        subset=["label"]
    )
    if train_df.isEmpty():
        log.warning(
            "no examples to learn from; no model is saved in %s", model_dir.path
        )
        return
    model = estimator.fit(_vectorize_features(train_df))
    with model_dir.new_version() as staging_dir:
        model.save((staging_dir / "model").path)


def predict_value(
    df: DataFrame, model_dir: Folder, output_col: str, untrained: Column
) -> DataFrame:
    """Add the latest linear model's prediction as ``output_col``, using ``untrained`` if no model is saved."""
    if not (version_dir := model_dir.latest_version()):
        return df.withColumn(output_col, untrained)
    predictions = LinearRegressionModel.load((version_dir / "model").path).transform(
        _vectorize_features(df)
    )
    return predictions.withColumnRenamed("prediction", output_col)


def predict_probability(
    df: DataFrame, model_dir: Folder, output_col: str, untrained: Column
) -> DataFrame:
    """Add the latest logistic model's probability as ``output_col``, using ``untrained`` if no model is saved."""
    if not (version_dir := model_dir.latest_version()):
        return df.withColumn(output_col, untrained)
    model = (
        LogisticRegressionModel.load((version_dir / "model").path)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return model.transform(_vectorize_features(df)).withColumn(
        output_col, vector_to_array("probability")[1]
    )
