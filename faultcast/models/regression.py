"""Interpretable risk models: logistic regression and Cox proportional hazards.

Both are fitted with Newton's method, which converges to within rounding error in a few iterations.
Rows with identical features are first aggregated into one weighted row, and each iteration runs a
single Spark aggregation that returns only moment matrices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import sum_columns, zero_if_null
from faultcast.operators.relational import create_literal_df
from faultcast.sources.workspace import materialize

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so the final error is about the square of this step size.
_CONVERGENCE_TOLERANCE = 1e-6


class _Objective(NamedTuple):
    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def _maximise(
    log_likelihood: Callable[[np.ndarray], _Objective],
    initial_params: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Find the parameters maximising a concave log-likelihood minus ``sum(ridge * params ** 2) / 2``."""
    params = initial_params
    step = np.zeros_like(initial_params)
    best_value = -math.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = params + step
        value, gradient, curvature = log_likelihood(candidate)
        value -= ridge @ candidate**2 / 2
        if not value >= best_value - 1e-12 * abs(best_value):
            step = step / 2
            continue
        params, best_value = candidate, value
        step = np.linalg.solve(curvature + np.diag(ridge), gradient - ridge * params)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return params + step
    raise ArithmeticError(f"the fit did not converge in {_MAX_ITERATIONS} passes")


def _weighted_moments(weight: Column, features: Sequence[str]) -> Column:
    """Return the matrix of weighted sums of pairwise products of ``[1, *features]``."""
    terms = [F.lit(1.0), *map(F.col, features)]
    return F.array(*(F.array(*(F.sum(weight * (a * b)) for b in terms)) for a in terms))


def _linear_predictor(coefficients: np.ndarray, features: Sequence[str]) -> Column:
    return sum_columns(
        F.col(name) * float(value) for name, value in zip(features, coefficients)
    )


def logistic_odds_ratios(
    samples: DataFrame, features: Sequence[str], penalty: float
) -> DataFrame:
    """Fit a logistic regression and return odds ratios for the features and the ``intercept``.

    Minimises the mean log loss plus ``penalty`` times the sum of squared feature coefficients.
    The odds ratios are null unless both classes are present.
    """
    grouped = materialize(
        samples.groupBy(*features).agg(
            F.count("label").alias("n"), F.sum("label").alias("positive")
        )
    )
    n, positive = F.col("n"), F.col("positive")
    n_samples, n_positive = grouped.agg(
        zero_if_null(F.sum(n)), zero_if_null(F.sum(positive))
    ).first()

    logit = F.col("logit")
    probability = 1 / (1 + F.exp(-logit))
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    aggregates = [
        F.sum(positive * logit - n * softplus),
        _weighted_moments(positive - n * probability, features)[0],
        _weighted_moments(n * probability * (1 - probability), features),
    ]

    def log_likelihood(params: np.ndarray) -> _Objective:
        scored = grouped.withColumn(
            "logit", _linear_predictor(params[1:], features) + float(params[0])
        )
        value, gradient, curvature = scored.agg(*aggregates).first()
        return _Objective(value, np.array(gradient), np.array(curvature))

    odds_ratios = [None] * (len(features) + 1)
    if 0 < n_positive < n_samples:
        initial_params = np.array(
            [math.log(n_positive / (n_samples - n_positive)), *[0.0] * len(features)]
        )
        ridge = np.array([0.0, *[2 * penalty * n_samples] * len(features)])
        odds_ratios = np.exp(_maximise(log_likelihood, initial_params, ridge)).tolist()
    return create_literal_df(
        samples.sparkSession,
        [
            (term, ratio, n_samples, n_positive)
            for term, ratio in zip(["intercept", *features], odds_ratios)
        ],
        "term string, odds_ratio double, n_samples bigint, n_positive bigint",
    )


def cox_hazard_ratios(
    lifetimes: DataFrame, features: Sequence[str], penalty: float
) -> DataFrame:
    """Return each feature's hazard ratio, given each device's last ``day`` and ``failed`` flag.

    Maximises the partial log-likelihood, with Breslow's method for ties, minus ``penalty`` times
    the sum of squared coefficients. Each iteration collects one small matrix per day of the study.
    """
    grouped = materialize(
        lifetimes.groupBy("day", *features).agg(
            F.count("*").alias("n"), F.count_if("failed").alias("d")
        )
    )
    n_devices, n_failed, failed_sums = grouped.agg(
        zero_if_null(F.sum("n")),
        zero_if_null(F.sum("d")),
        _weighted_moments(F.col("d"), features)[0],
    ).first()
    aggregates = [
        F.sum("d").alias("d"),
        _weighted_moments(F.col("n") * F.exp("risk"), features).alias("moments"),
    ]

    def log_likelihood(params: np.ndarray) -> _Objective:
        scored = grouped.withColumn("risk", _linear_predictor(params, features))
        daily_rows = sorted(
            scored.groupBy("day").agg(*aggregates).collect(), key=lambda row: -row.day
        )
        failure_counts = np.array([row.d for row in daily_rows])
        risk_set_moments = np.cumsum([row.moments for row in daily_rows], axis=0)
        expected = risk_set_moments / risk_set_moments[:, :1, :1]
        mean = expected[:, 0, 1:]
        covariance = expected[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :]
        observed = np.array(failed_sums[1:])
        return _Objective(
            observed @ params - failure_counts @ np.log(risk_set_moments[:, 0, 0]),
            observed - failure_counts @ mean,
            np.tensordot(failure_counts, covariance, axes=1),
        )

    coefficients = np.zeros(len(features))
    if n_failed:
        coefficients = _maximise(
            log_likelihood, coefficients, np.full(len(features), 2 * penalty)
        )
    hazard_ratios = np.exp(coefficients).tolist()
    return create_literal_df(
        lifetimes.sparkSession,
        [
            (name, ratio, n_devices, n_failed)
            for name, ratio in zip(features, hazard_ratios)
        ],
        "feature string, hazard_ratio double, n_devices bigint, n_failed bigint",
    )
