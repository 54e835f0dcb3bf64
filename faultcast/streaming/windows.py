"""Event-time window counts. Each row is emitted once, when no on-time event can change it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, add_duration, count_steps
from faultcast.operators.features import error_count_name
from faultcast.operators.timing import kind_count_aggregates
from faultcast.streaming.watermarks import format_interval, deduplicate_on_time


def count_events_per_bucket(
    stream: DataFrame, width: timedelta, kinds: Sequence[str], delay: timedelta
) -> DataFrame:
    """Count events per device and epoch-aligned bucket, in total and for each of ``kinds``."""
    return (
        deduplicate_on_time(stream, delay)
        .groupBy("device_id", F.window("ts", format_interval(width)))
        .agg(*kind_count_aggregates(kinds))
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "bucket_start")
    )


def error_bursts(stream: DataFrame, gap: timedelta, delay: timedelta) -> DataFrame:
    """Sessionize each device's errors into bursts, emitting each after a pause exceeding ``gap``.

    Run with ``replay.STREAM_SETTINGS``, which merges an error storm's sessions before the shuffle.
    """
    return (
        deduplicate_on_time(stream, delay)
        .groupBy("device_id", F.session_window("ts", format_interval(gap)))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_errors"),
        )
        .drop("session_window")
    )


def count_trailing_errors(
    stream: DataFrame,
    windows: Sequence[timedelta],
    delay: timedelta,
    step: timedelta = DAY,
) -> DataFrame:
    """Count errors in each trailing window, for each device and grid time ``t`` with errors.

    Also accepts a batch DataFrame, so training and live scoring share this code.
    """
    window_duration = count_steps(max(windows), step) * step
    count_exprs = {
        error_count_name(window): F.count_if(
            F.col("ts") >= add_duration("window.end", -window)
        )
        for window in windows
    }
    return (
        deduplicate_on_time(stream, delay)
        .select(
            "device_id",
            "ts",
            F.window("ts", format_interval(window_duration), format_interval(step)),
        )
        .groupBy("device_id", "window")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select("device_id", F.col("window.end").alias("t"), *count_exprs)
    )
