"""Voltage dip analysis to distinguish failing power supplies from site-wide mains faults."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import MINUTE, bucket_index, bucket_start
from faultcast.operators.trailing import (
    attach_features,
    event_count,
    compute_trailing_aggregates,
)


def find_isolated_dips(
    dips: DataFrame,
    devices: DataFrame,
    min_devices: int = 3,
    min_share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Return the minutes (``ts``) in which a device in ``devices`` had a dip that was not site-wide.

    A dip is site-wide if at least ``min_devices`` and ``min_share`` of the site's devices report
    one in the same clock minute.
    """
    minute = bucket_start(bucket_index("ts", MINUTE), MINUTE).alias("ts")
    device_dips = dips.select("device_id", minute).distinct().join(devices, "device_id")
    site_sizes = devices.groupBy("site").agg(F.count("*").alias("size"))
    meets_min_share = (
        F.col("count") * min_share.denominator >= F.col("size") * min_share.numerator
    )
    concurrent_dips = (
        device_dips.groupBy("site", "ts").count().filter(F.col("count") >= min_devices)
    )
    site_wide_dips = concurrent_dips.join(site_sizes, "site").filter(meets_min_share)
    return device_dips.join(site_wide_dips, ["site", "ts"], "left_anti").select(
        "device_id", "ts"
    )


def compute_failure_risk_by_dips(
    samples: DataFrame,
    dips: DataFrame,
    window: timedelta,
    bin_lower_bounds: Sequence[int],
) -> DataFrame:
    """Compute the failure rate of labelled samples, binned by dip count in the trailing ``window``.

    ``min_dips`` is the inclusive lower bound of each bin.
    """
    with_dip_counts = attach_features(
        samples, compute_trailing_aggregates(dips, {"dips": event_count(window)})
    )
    matching_bounds = (
        F.when(F.col("dips") >= bound, bound) for bound in bin_lower_bounds
    )
    return with_dip_counts.groupBy(
        F.greatest(F.lit(0), *matching_bounds).alias("min_dips")
    ).agg(
        F.count("*").alias("n_samples"),
        F.sum("label").alias("n_positive"),
        F.avg("label").alias("failure_rate"),
    )
