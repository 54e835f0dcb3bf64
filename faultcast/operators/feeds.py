"""Union, deduplication and data quality checks for event feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import elapsed_micros, to_micros, utc_date
from faultcast.operators.ordered import compute_exact_stats
from faultcast.operators.relational import (
    aggregate_after_join,
    first_per_group,
    union_all,
)


def union_sources(
    sources: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union all feeds, tagging each row with its feed name. Missing columns are null."""
    return union_all(
        df.withColumn(source_col, F.lit(source)) for source, df in sources.items()
    )


def deduplicate_events(
    df: DataFrame,
    tiebreakers: Sequence[str],
    *,
    keys: Sequence[str] = ("event_id",),
    time: str = "ts",
) -> DataFrame:
    """Keep the first row per key, ordered by time and ``tiebreakers`` (ascending, nulls last)."""
    return first_per_group(
        df, keys, [F.asc_nulls_last(column) for column in (time, *tiebreakers)]
    )


def merge_logs(
    sources: Mapping[str, DataFrame],
    tiebreakers: Sequence[str] = (),
    *,
    keys: Sequence[str] = ("event_id",),
    time: str = "ts",
) -> DataFrame:
    """Union feeds and keep the first row per key by time, then ``source``, then ``tiebreakers``."""
    return deduplicate_events(
        union_sources(sources), ["source", *tiebreakers], keys=keys, time=time
    )


def join_inventory(
    df: DataFrame, devices: DataFrame, *, key: str = "device_id"
) -> DataFrame:
    """Left join the inventory to a table or stream. ``in_inventory`` is false for unknown devices.

    The inventory grows with the fleet, so there is no broadcast hint: Spark broadcasts it while
    it is small, and otherwise splits the skewed join partitions of high-volume devices.
    """
    inventory = devices.withColumn("in_inventory", F.lit(True))
    attributes = [column for column in inventory.columns if column != key]
    joined = df.join(inventory, key, "left").select(*df.columns, *attributes)
    return joined.fillna(False, ["in_inventory"])


def audit_feeds(
    feeds: Mapping[str, DataFrame], devices: DataFrame, late_threshold: timedelta
) -> DataFrame:
    """Count data quality issues per feed and arrival date.

    Covers duplicates, null keys, unknown devices, late arrivals and out-of-range timestamps.
    """
    columns = ["event_id", "device_id", "ts", "received_at"]
    events = union_sources(
        {name: feed.select(*columns) for name, feed in feeds.items()}, "feed"
    )
    device_id = F.col("device_id")
    ts = F.col("ts")
    delay = elapsed_micros("ts", "received_at")
    quality_checks = {
        "n_no_device": device_id.isNull(),
        "n_no_ts": ts.isNull(),
        "n_unlisted": device_id.isNotNull() & ~F.col("in_inventory"),
        "n_late": delay > to_micros(late_threshold),
        "n_future": delay < 0,
        "n_unobserved": (ts < F.col("observed_from")) | (ts >= F.col("observed_to")),
    }
    return (
        join_inventory(events, devices)
        .groupBy("feed", utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_distinct("event_id")).alias("n_repeats"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )


def estimate_clock_offsets(
    events: DataFrame, other_feed: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Estimate each device's clock offset from the events present in both feeds.

    A positive offset means ``other_feed`` is ahead. A device is ``skewed`` if its median offset
    exceeds the tolerance in either direction. Duplicate events count once.
    """
    timestamped = other_feed.filter(F.col("ts").isNotNull())
    matched = events.join(
        timestamped.groupBy("event_id").agg(F.min("ts").alias("other")), "event_id"
    )
    offset = F.min(elapsed_micros("ts", "other")).alias("offset")
    offsets = aggregate_after_join(matched, ["event_id", "device_id"], offset)
    return compute_exact_stats(offsets, ["device_id"], "offset").select(
        "device_id",
        F.col("n").alias("n_pairs"),
        *(F.col(name).alias(f"{name}_offset_us") for name in ("min", "median", "max")),
        (F.abs("median") > to_micros(tolerance)).alias("skewed"),
    )
