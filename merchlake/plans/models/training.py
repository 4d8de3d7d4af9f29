"""Shared model training utilities."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from merchlake.sources.output import Output

# Set well above the feature cardinality to keep hash collisions rare.
NUM_HASH_FEATURES = 4096


def train_and_save_model(
    output: Output,
    name: str,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
) -> PipelineModel:
    """Fit a model, save it under ``name``, and return the reloaded model.

    Feature hashing avoids an extra pass to collect categories. Null or unseen values contribute nothing
    to a prediction instead of raising an error.
    """
    if train_df.isEmpty():
        raise ValueError(f"{name} has no examples before the cutoff to learn from")
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    Pipeline(stages=[hasher, estimator]).fit(train_df).write().overwrite().save(
        output.path(name)
    )
    return PipelineModel.load(output.path(name))
