"""Weibull lifetime fits. A shape below 1 indicates early-life failures; above 1, wear-out."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.operators.relational import join_null_safe, prepare_lookup_table
from faultcast.sources.workspace import materialize

_BINS_PER_LOG_UNIT = 32
_SERIES_TERMS = 10


def fit_weibull(lifetimes: DataFrame, group_col: str, min_durations: int) -> DataFrame:
    """Fit ``shape`` and ``scale_days`` per group by maximum likelihood with right censoring.

    Expects a positive ``duration_days`` and a ``failed`` flag per device. Both estimates are null
    if the group's failures have fewer than ``min_durations`` distinct durations.

    The likelihood needs the sum of ``exp(-shape * log_ratio)`` for many candidate shapes, where
    ``log_ratio`` is the log of the group's longest duration divided by the device's. To avoid a
    scan per candidate, a single pass computes the moments of ``log_ratio`` in narrow log-spaced
    bins. Their Taylor series give the sum to within rounding error for any shape, using at most a
    few thousand values per group.
    """
    if min_durations < 2:
        raise ValueError("a shape needs at least 2 distinct durations")
    lifetimes = materialize(lifetimes.select(group_col, "duration_days", "failed"))
    group_stats = materialize(
        lifetimes.groupBy(group_col).agg(
            F.count("*").alias("n_devices"),
            F.count_if("failed").alias("n_failed"),
            F.count_distinct(F.when(F.col("failed"), F.col("duration_days"))).alias(
                "n_durations"
            ),
            F.max("duration_days").alias("longest"),
        )
    )
    log_ratio = F.log(F.col("longest") / F.col("duration_days"))
    centre = F.when(
        log_ratio > 0,
        F.exp(F.rint(F.log(log_ratio) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT),
    )
    taylor_terms = [
        F.sum(F.pow(F.col("centre") - log_ratio, order)) / math.factorial(order)
        for order in range(_SERIES_TERMS)
    ]
    bins = (
        join_null_safe(
            lifetimes,
            prepare_lookup_table(
                group_stats.where(F.col("n_durations") >= min_durations)
            ),
            [group_col],
        )
        .withColumn("centre", centre.otherwise(0.0))
        .groupBy(group_col, "longest", "n_failed", "centre")
        .agg(
            F.array(*taylor_terms).alias("series"),
            F.sum(F.when(F.col("failed"), log_ratio)).alias("failed_v"),
        )
    )

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        polynomial = np.polynomial.polynomial
        centres = group["centre"].to_numpy()
        series = np.stack(group["series"]).T
        max_duration = group["longest"].iloc[0]
        n_failed = group["n_failed"].iloc[0]
        failed_mean = group["failed_v"].sum() / n_failed
        derivative = polynomial.polyder(series)
        low, high = 1e-6, 1e18
        for _ in range(64):
            shape = math.sqrt(low * high)
            decay = np.exp(-shape * centres)
            bin_sums = polynomial.polyval(shape, series)
            total = decay @ bin_sums
            weighted_mean = (
                decay
                @ (centres * bin_sums - polynomial.polyval(shape, derivative))
                / total
            )
            is_increasing = 1 / shape + weighted_mean > failed_mean
            low, high = (shape, high) if is_increasing else (low, shape)
        scale = max_duration * (total / n_failed) ** (1 / shape)
        return group[[group_col]].head(1).assign(shape=shape, scale_days=scale)

    schema = f"{group_col} {lifetimes.schema[group_col].dataType.simpleString()}, shape double, scale_days double"
    fits = bins.groupBy(group_col).applyInPandas(fit_group, schema)
    return join_null_safe(
        group_stats.select(group_col, "n_devices", "n_failed"),
        fits,
        [group_col],
        "left",
    )
