"""Random forests that predict whether a device will fail and its time to failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.models.layout import stable_layout
from faultcast.operators.relational import create_literal_df, union_all
from faultcast.sources.workspace import materialize

SEED = 42

_SAMPLE_KEYS = ("device_id", "t")


def fit_failure_model(
    train: DataFrame,
    features: Sequence[str],
    *,
    seed: int = SEED,
    max_depth: int = 6,
    num_trees: int = 24,
) -> PipelineModel:
    """Fit a classifier to samples with ``device_id``, ``t``, ``label`` and ``weight`` columns.

    The samples are read twice, so checkpoint them first if they are expensive to compute.
    The returned pipeline imputes missing features with their training mean. It can be saved,
    and scores both batch and streaming DataFrames through :func:`score_samples`.
    """
    classifier = RandomForestClassifier(
        weightCol="weight",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=10,
        seed=seed,
    )
    return _fit(
        train.select(*_SAMPLE_KEYS, *features, "label", "weight"),
        features,
        classifier,
        (0, 1),
    )


def score_samples(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted failure probability."""
    score = vector_to_array(F.col("probability"))[1]
    return model.transform(samples).select(*samples.columns, score.alias("score"))


def estimate_remaining_time(
    train: DataFrame,
    samples: DataFrame,
    features: Sequence[str],
    target_col: str,
    prediction_col: str,
) -> DataFrame:
    """Fit a regressor to ``target_col`` in ``train`` and add ``prediction_col`` to ``samples``.

    Predictions are null if ``train`` is empty.
    """
    train = materialize(
        train.select(*_SAMPLE_KEYS, *features, F.col(target_col).alias("label"))
    )
    if train.isEmpty():
        return samples.withColumn(prediction_col, F.lit(None).cast("double"))
    regressor = RandomForestRegressor(
        predictionCol=prediction_col,
        numTrees=24,
        maxDepth=5,
        minInstancesPerNode=20,
        seed=SEED,
    )
    return (
        _fit(train, features, regressor)
        .transform(samples)
        .select(*samples.columns, prediction_col)
    )


def _fit(
    train: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    classes: Sequence[int] = (),
) -> PipelineModel:
    n_rows, non_null_counts, class_counts = train.agg(
        F.count("*"),
        F.array(*map(F.count, features)),
        F.array(*(F.count_if(F.col("label") == label) for label in classes)),
    ).first()
    # A new fleet may have no failures yet. Add a null-feature placeholder row per missing class.
    if missing_class_rows := [
        (label, 1.0) for label, count in zip(classes, class_counts) if count == 0
    ]:
        placeholders = create_literal_df(
            train.sparkSession, missing_class_rows, "label int, weight double"
        )
        train = union_all([train, placeholders])
    all_null_cols = [
        name for name, count in zip(features, non_null_counts) if count == 0
    ]
    imputed_cols = [f"{name}_filled" for name in features]
    stages = [
        Imputer(strategy="mean", inputCols=list(features), outputCols=imputed_cols),
        VectorAssembler(inputCols=imputed_cols, outputCol="features"),
        estimator,
    ]
    with stable_layout(
        train.fillna(0, all_null_cols), n_rows, _SAMPLE_KEYS
    ) as partitioned:
        return Pipeline(stages=stages).fit(partitioned)
