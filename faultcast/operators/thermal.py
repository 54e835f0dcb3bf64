"""Error rates by temperature, and temperature outlier detection within peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import utc_date
from faultcast.functions.numbers import floor_div, zero_if_null
from faultcast.operators.ordered import compute_exact_stats
from faultcast.operators.relational import join_null_safe, prepare_lookup_table
from faultcast.sources.workspace import materialize


def compute_temperature_error_rates(
    temperatures: DataFrame, errors: DataFrame, band_width: int
) -> DataFrame:
    """Bucket device-days by peak temperature and compute error counts and rates per band."""
    device_day_keys = ["device_id", utc_date("ts").alias("day")]
    daily_peaks = temperatures.groupBy(*device_day_keys).agg(
        F.max("value").alias("peak")
    )
    error_counts = errors.groupBy(*device_day_keys).agg(F.count("*").alias("n"))
    temp_band = floor_div(F.floor("peak"), band_width) * band_width
    return (
        daily_peaks.join(error_counts, ["device_id", "day"], "left")
        .groupBy(temp_band.cast("int").alias("temp_band"))
        .agg(
            F.count("*").alias("n_device_days"),
            F.count("n").alias("n_affected"),
            zero_if_null(F.sum("n")).alias("n_errors"),
            (F.count("n") / F.count("*")).alias("affected_share"),
        )
    )


def detect_peer_outliers(
    temperatures: DataFrame,
    devices: DataFrame,
    min_readings: int,
    mad_threshold: float,
    by: str,
) -> DataFrame:
    """Flag devices whose median temperature is an outlier within their peer group.

    Deviation from the peer median is measured in median absolute deviations (MAD). Medians are
    robust to the stuck sensors this is meant to detect. They are computed exactly, using the lower
    middle value for an even count.
    """
    device_medians = materialize(
        compute_exact_stats(temperatures, ["device_id"], "value")
        .filter(F.col("n") >= min_readings)
        .join(devices, "device_id")
        .select(
            "device_id",
            by,
            F.col("n").alias("n_readings"),
            F.col("lower_median").alias("median_temp"),
        )
    )

    def add_peer_median(df: DataFrame, column: str, alias: str) -> DataFrame:
        peers = compute_exact_stats(df, [by], column).select(
            by, F.col("lower_median").alias(alias)
        )
        return join_null_safe(df, prepare_lookup_table(peers), [by])

    temp_diff = F.col("median_temp") - F.col("peer_median")
    medians = add_peer_median(device_medians, "median_temp", "peer_median")
    return (
        add_peer_median(
            medians.withColumn("distance", F.abs(temp_diff)), "distance", "peer_mad"
        )
        .drop("distance")
        .withColumn("deviation", F.try_divide(temp_diff, "peer_mad"))
        .withColumn("is_outlier", F.abs("deviation") > mad_threshold)
    )
