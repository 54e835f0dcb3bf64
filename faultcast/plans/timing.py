"""Jobs that analyze the timing and frequency of device events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from faultcast.functions.clock import MINUTE
from faultcast.models.daily_health import error_level_segments
from faultcast.operators import timing
from faultcast.plans.defaults import BUCKET_WIDTH, BURST_GAP, COUNTED_KINDS
from faultcast.sources.fleet import Fleet


def bucket_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    width: timedelta = BUCKET_WIDTH,
    kinds: Sequence[str] = COUNTED_KINDS,
) -> DataFrame:
    """Count telemetry events per device and time bucket, with one column per listed kind."""
    return timing.count_events_per_bucket(Fleet(spark, data_dir).events(), width, kinds)


def interarrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interarrival time statistics for each device's errors."""
    return timing.interarrival_stats(Fleet(spark, data_dir).errors())


def error_bursts(
    spark: SparkSession, data_dir: str, *, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Sessionize each device's errors into bursts separated by inactivity gaps."""
    return timing.detect_bursts(Fleet(spark, data_dir).errors(), gap)


def error_storms(
    spark: SparkSession,
    data_dir: str,
    *,
    width: timedelta = MINUTE,
    min_errors: int = 10,
) -> DataFrame:
    """Find device-days with at least ``min_errors`` errors within ``width``, and their peaks."""
    return timing.detect_storms(Fleet(spark, data_dir).errors(), width, min_errors)


def error_rate_change_points(
    spark: SparkSession, data_dir: str, *, min_gain: int = 10
) -> DataFrame:
    """Segment each device's error rate at change points, which indicate fault onset or repair."""
    fleet = Fleet(spark, data_dir)
    return error_level_segments(fleet.devices(), fleet.errors(), min_gain)
