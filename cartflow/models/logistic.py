"""Shared binary classifier. Its probabilities are calibrated, so they can be summed and compared."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_FEATURES = 1 << 12


def _prefix_features(features: Mapping[str, Column]) -> dict[str, Column]:
    return {f"feature_{name}": value for name, value in features.items()}


def fit(
    examples: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    penalty: float = 0.01,
) -> PipelineModel:
    """Fit a ridge logistic regression.

    Numeric features are used as is and must be finite. Strings and booleans are hashed as categorical features, so
    unseen categories don't raise errors. Null features are ignored. One all-null example per label is added (Laplace
    smoothing), which keeps the model defined when the training data is empty or has only one class.
    """
    feature_columns = _prefix_features(features)
    training_data = examples.select(
        label.cast("double").alias("label"),
        *(value.alias(name) for name, value in feature_columns.items()),
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_columns),
            outputCol="features",
            numFeatures=_NUM_FEATURES,
        ),
        LogisticRegression(family="binomial", regParam=penalty, maxIter=50, tol=1e-6),
    ]
    return Pipeline(stages=stages).fit(
        training_data.unionByName(prior, allowMissingColumns=True)
    )


def with_probability(
    df: DataFrame, model: PipelineModel, features: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored = model.transform(df.withColumns(_prefix_features(features)))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )
