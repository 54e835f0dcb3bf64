"""Unsupervised models: device error profile clustering and event mix anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import utc_date, week_start
from faultcast.functions.numbers import sum_columns
from faultcast.models.forests import SEED
from faultcast.models.layout import stable_layout
from faultcast.operators.timing import kind_count_aggregates
from faultcast.sources.schemas import CELL_KEYS
from faultcast.sources.workspace import materialize

_PROFILE_FEATURES = ("n_errors", "n_rows", "n_cols", "n_days")
_ROUNDING_TOLERANCE = 1e-9


def error_profiles(errors: DataFrame) -> DataFrame:
    """Count each device's errors and the distinct memory rows, columns and dates affected."""
    return (
        errors.groupBy(*CELL_KEYS, utc_date("ts").alias("day"))
        .count()
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("n_errors"),
            F.count_distinct("dimm", "bank", "row_id").alias("n_rows"),
            F.count_distinct("dimm", "bank", "col_id").alias("n_cols"),
            F.count_distinct("day").alias("n_days"),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int, *, seed: int = SEED) -> DataFrame:
    """Add a k-means ``cluster`` to the output of :func:`error_profiles`, using log-scaled features.

    Clusters are numbered by ascending error volume. Identical profiles are aggregated into one
    weighted point before fitting.
    """
    profiles = materialize(profiles)
    features = array_to_vector(F.array(*map(F.log1p, _PROFILE_FEATURES)))
    points = profiles.groupBy(*_PROFILE_FEATURES).count()
    n_points = points.count()
    if n_points == 0:
        return profiles.withColumn("cluster", F.lit(0))
    with stable_layout(points, n_points, _PROFILE_FEATURES) as partitioned:
        kmeans = KMeans(k=k, weightCol="count", seed=seed, maxIter=100, tol=1e-3)
        model = kmeans.fit(partitioned.withColumn("features", features))
    ranks = np.argsort(
        np.argsort([centre[0] for centre in model.clusterCenters()])
    ).tolist()
    assigned = model.transform(profiles.withColumn("features", features))
    return assigned.select(
        *profiles.columns, F.lit(ranks)[F.col("prediction")].alias("cluster")
    )


def event_mix_anomalies(
    events: DataFrame, kinds: Sequence[str], n_components: int
) -> DataFrame:
    """Score each device-week by its reconstruction error under a fleet-wide PCA.

    Each device-week is a vector of log event counts per kind. ``anomaly_score`` is its squared
    distance from the subspace of the top ``n_components`` principal components. Only the moments
    needed for the covariance matrix are collected to the driver.
    """
    device_weeks = materialize(
        events.filter(F.col("kind").isin(*kinds))
        .groupBy("device_id", week_start("ts").alias("week_start"))
        .agg(*kind_count_aggregates(kinds))
    )
    features = [f"n_{kind}" for kind in kinds]
    device_weeks = device_weeks.withColumns({name: F.log1p(name) for name in features})
    products = [
        F.avg(F.col(a) * F.col(b))
        for a, b in combinations_with_replacement(features, 2)
    ]
    moments = device_weeks.agg(*map(F.avg, features), *products).first()
    mean, upper_triangle = np.split(
        np.array([moment or 0.0 for moment in moments]), [len(features)]
    )

    second_moments = np.zeros((len(features), len(features)))
    second_moments[np.triu_indices(len(features))] = upper_triangle
    _, eigenvectors = np.linalg.eigh(second_moments - np.outer(mean, mean), UPLO="U")
    residuals = [
        sum_columns(
            F.col(name) * weight for name, weight in zip(features, eigenvector.tolist())
        )
        - float(mean @ eigenvector)
        for eigenvector in eigenvectors.T[: len(features) - n_components]
    ]
    score = F.col("score")
    return device_weeks.withColumn(
        "score", sum_columns(F.pow(residual, 2) for residual in residuals)
    ).select(
        "device_id",
        "week_start",
        "n_events",
        F.when(score >= _ROUNDING_TOLERANCE, score)
        .otherwise(0.0)
        .alias("anomaly_score"),
    )
