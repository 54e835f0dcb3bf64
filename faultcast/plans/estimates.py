"""Approximate aggregation jobs that accept a small, bounded error for constant memory use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import utc_date, week_start
from faultcast.operators import sketches
from faultcast.operators.feeds import join_inventory
from faultcast.operators.upserts import upsert_device_sketches
from faultcast.sources.fleet import Fleet
from faultcast.sources.intake import IncrementalReader
from faultcast.sources.schemas import CELL_KEYS
from faultcast.sources.stores import IncrementalTable
from faultcast.sources.workspace import resolve_output_location


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct faulty memory cells and affected devices per hardware model and week."""
    fleet = Fleet(spark, data_dir)
    errors = join_inventory(fleet.addressed_errors(keep_copies=True), fleet.devices())
    return sketches.approx_distinct(
        errors.withColumn("week_start", week_start("ts")),
        ["model", "week_start"],
        {"approx_cells": CELL_KEYS, "approx_devices": ["device_id"]},
    )


def approx_rolling_error_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[int] = (1, 7, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct devices with errors per site over rolling windows of ``days`` days.

    One sketch per site and day is stored in ``output_dir/sketches``, and every window is computed
    from those. Subsequent runs merge new errors, including late arrivals, by event date.
    """
    fleet = Fleet(spark, data_dir)
    output = resolve_output_location(spark, output_dir, "approx_rolling_error_devices")
    errors = fleet.errors(keep_copies=True).select(
        "event_id", "device_id", utc_date("ts").alias("day"), "received_at"
    )

    def build_daily_sketches(df: DataFrame) -> DataFrame:
        return sketches.build_daily_device_sketches(
            join_inventory(df, fleet.devices()), "site"
        )

    table = IncrementalTable(
        output / "sketches", build_daily_sketches(errors).schema, "day"
    )
    reader = IncrementalReader(
        output / "intake", [errors], ["event_id"], keep_copies=True
    )
    for batch_id, batch_df in reader.batches(F.lit("all")):
        upsert_device_sketches(table, batch_id, build_daily_sketches(batch_df), "site")
    return sketches.estimate_rolling_device_counts(table.read(), "site", days)


def approx_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate reading quantiles per hardware model and event kind, to set alert thresholds."""
    fleet = Fleet(spark, data_dir)
    readings = join_inventory(fleet.readings(), fleet.devices())
    return sketches.approx_quantiles(readings, ["model", "kind"], percents, rank_error)


def approx_heavy_cells(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter memory cells in the error log, counting duplicate deliveries."""
    return sketches.find_heavy_hitters(
        Fleet(spark, data_dir).addressed_errors(keep_copies=True), CELL_KEYS, share
    )
