"""Shared feature hashing and model persistence for the linear models.

Models are trained on one weighted row per combination of inputs. This gives the same model as
training on individual tickets, but the cost per iteration does not grow with the ticket count.
"""

import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

# With this many hash buckets per category, fewer than 1 in 32 categories has a hash collision.
_SLOTS_PER_CATEGORY = 32


def fit_and_save(
    estimator: Estimator,
    train_df: DataFrame,
    input_cols: Sequence[str],
    output: str,
    feature_slots: int | None = None,
) -> tuple[PipelineModel, str]:
    """Fit a pipeline, save it to a unique path, and return the reloaded model and its path.

    ``input_cols`` may be string or numeric. They are hashed, so unseen and null values need no
    special handling. ``feature_slots`` is the number of hash buckets; by default it scales with
    the number of categories in ``train_df``.
    """
    if feature_slots is None:
        cardinality_expr = " + ".join(
            f"approx_count_distinct({name}) + 1" for name in input_cols
        )
        (cardinality,) = train_df.selectExpr(cardinality_expr).first()
        feature_slots = _SLOTS_PER_CATEGORY << cardinality.bit_length()
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=feature_slots
    )
    model_path = f"{output}/model-{uuid.uuid4().hex}"
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(model_path)
    return PipelineModel.load(model_path), model_path
