"""Event timing: time buckets, inter-arrival statistics, and burst and storm detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    SECOND,
    bucket_index,
    bucket_start,
    elapsed_micros,
    epoch_hours,
    to_micros,
    add_duration,
    utc_date,
)
from faultcast.operators.ordered import (
    MergeableAggregate,
    compute_exact_stats,
    add_running_aggregates,
)
from faultcast.operators.relational import explode_variants


def kind_count_aggregates(kinds: Sequence[str]) -> list[Column]:
    """Return count aggregates: ``n_events`` for all kinds and ``n_<kind>`` for each listed kind."""
    kind_counts = [
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds
    ]
    return [F.count("*").alias("n_events"), *kind_counts]


def count_events_per_bucket(
    events: DataFrame,
    width: timedelta,
    kinds: Sequence[str],
    *,
    key: str = "device_id",
    time: str = "ts",
) -> DataFrame:
    """Count events per key and non-empty epoch-aligned bucket, in total and by listed kind."""
    start = bucket_start(bucket_index(time, width), width).alias("bucket_start")
    return events.groupBy(key, start).agg(*kind_count_aggregates(kinds))


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, session_col: str
) -> DataFrame:
    """Assign per-key session IDs to ``[first_ts, last_ts]`` spans.

    Inactivity longer than ``gap`` starts a new session. Spans should be pre-aggregated by time
    bucket, since all of a key's spans are sorted in one window partition.
    """
    time_window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = elapsed_micros(prev_max_ts, "first_ts") > to_micros(gap)
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_spans = spans.withColumn(session_col, is_new_session)
    return flagged_spans.withColumn(
        session_col, F.count_if(session_col).over(running_window)
    )


def detect_bursts(
    events: DataFrame,
    gap: timedelta,
    *,
    keys: Sequence[str] = ("device_id",),
    time: str = "ts",
) -> DataFrame:
    """Sessionize events into bursts, returning ``first_ts``, ``last_ts`` and ``n_errors`` for each.

    Inactivity longer than ``gap`` ends a burst. Events in the same ``gap``-wide bucket always
    belong to the same burst, so only the buckets need sorting.
    """
    spans = events.groupBy(*keys, bucket_index(time, gap).alias("bucket")).agg(
        F.min(time).alias("first_ts"),
        F.max(time).alias("last_ts"),
        F.count("*").alias("n_errors"),
    )
    return (
        sessionize_spans(spans, keys, gap, "burst")
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_errors").alias("n_errors"),
        )
        .drop("burst")
    )


def interarrival_stats(
    events: DataFrame, *, key: str = "device_id", time: str = "ts"
) -> DataFrame:
    """Compute the count, minimum, mean, median and maximum of inter-arrival times per key."""
    ts_counts = events.groupBy(key, time).agg(F.count("*").alias("n"))
    with_previous = add_running_aggregates(
        ts_counts,
        [key],
        [time],
        epoch_hours(time),
        before={"previous": MergeableAggregate(F.max, time)},
    )
    # Each distinct timestamp yields one gap from the previous one, plus a gap of 0 per additional
    # event at that time. The first timestamp yields a zero-weight row to retain single-event keys.
    is_first = F.col("previous").isNull()
    gap = F.when(is_first, 0).otherwise(elapsed_micros("previous", time))
    gap_variants = [
        {"gap": gap, "weight": (~is_first).cast("bigint"), "keep": True},
        {"gap": 0, "weight": F.col("n") - 1, "keep": F.col("n") > 1},
    ]
    gaps = with_previous.select(key, explode_variants(gap_variants)).filter("keep")
    # Gaps span many orders of magnitude, so coarse buckets partition them well enough.
    return compute_exact_stats(
        gaps, [key], "gap", weight="weight", resolution=8
    ).select(
        key,
        F.col("n").alias("n_gaps"),
        *(
            (F.col(statistic) / to_micros(SECOND)).alias(f"{statistic}_gap_s")
            for statistic in ("min", "mean", "median", "max")
        ),
    )


def detect_storms(
    events: DataFrame,
    width: timedelta,
    min_rate: int,
    *,
    key: str = "device_id",
    time: str = "ts",
) -> DataFrame:
    """Find each key's days with at least ``min_rate`` events in a window ``[ts, ts + width)``.

    ``peak_errors`` is the day's highest window count and ``peak_start`` is the earliest ``ts`` with
    that count. Each event increments the count at ``ts - width`` and decrements it at ``ts``, so
    one running sum gives all sliding-window counts and the cost per event is independent of
    event density.
    """
    n = F.col("n")
    deltas = [
        {time: add_duration(time, -width), "enters": True, "n": n},
        {time: F.col(time), "enters": False, "n": n},
    ]
    ts_counts = events.groupBy(key, time).agg(F.count("*").alias("n"))
    timeline = ts_counts.select(key, explode_variants(deltas))
    rate_agg = {
        "rate": MergeableAggregate(F.sum, F.when(F.col("enters"), n).otherwise(-n))
    }
    return (
        add_running_aggregates(
            timeline, [key], [time, "enters"], epoch_hours(time), before=rate_agg
        )
        .filter(~F.col("enters"))
        .groupBy(key, utc_date(time).alias("day"), "rate")
        .agg(F.min(time).alias("start"), F.sum("n").alias("n"))
        .groupBy(key, "day")
        .agg(
            F.max("rate").alias("peak_errors"),
            F.max_by("start", "rate").alias("peak_start"),
            F.sum("n").alias("n_errors"),
        )
        .filter(F.col("peak_errors") >= min_rate)
    )
