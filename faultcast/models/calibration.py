"""Probability calibration for raw model scores."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from faultcast.operators.evaluation import count_by_score
from faultcast.sources.workspace import materialize


def isotonic_calibration(samples: DataFrame) -> DataFrame:
    """Return a calibrated ``probability`` for each distinct score using isotonic regression.

    The model is fitted on one weighted row per score rather than on individual samples.
    """
    counts = materialize(count_by_score(samples))
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="n_samples",
        predictionCol="probability",
    )
    model = regression.fit(
        counts.withColumn("rate", counts.n_positive / counts.n_samples)
    )
    return model.transform(counts)
