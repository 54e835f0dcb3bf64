"""Jobs that analyze spatial patterns of memory faults and prioritize repairs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from faultcast.functions.clock import DAY, WEEK, utc_datetime
from faultcast.operators import memory
from faultcast.operators.samples import build_labelled_grid
from faultcast.plans.defaults import RULE_MIN_ERRORS, RULE_WINDOW
from faultcast.sources.fleet import Fleet
from faultcast.sources.stores import write_by_day
from faultcast.sources.workspace import resolve_output_location


def fault_modes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = utc_datetime(2024, 1, 31)
) -> DataFrame:
    """Classify each memory bank by the spatial pattern of its errors as of a given date."""
    return memory.fault_modes(Fleet(spark, data_dir).addressed_errors(), as_of)


def fault_mode_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each memory bank escalated to a more widespread fault mode."""
    return memory.fault_mode_escalation(Fleet(spark, data_dir).addressed_errors())


def fault_mode_failure_risk(
    spark: SparkSession, data_dir: str, *, window: timedelta = WEEK
) -> DataFrame:
    """Compute the probability of failure in the next week by a device's worst fault mode."""
    fleet = Fleet(spark, data_dir)
    samples = build_labelled_grid(fleet.devices(), fleet.tickets())
    errors = fleet.addressed_errors(keep_copies=True)
    return memory.compute_failure_risk_by_mode(
        memory.add_worst_fault_mode(samples, errors, window)
    )


def fault_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physical fault regions: cells in a bank connected by shared rows or columns."""
    return memory.fault_regions(Fleet(spark, data_dir).addressed_errors())


def fault_persistence(
    spark: SparkSession, data_dir: str, *, lasting: timedelta = DAY, by: str = "model"
) -> DataFrame:
    """Compute each hardware model's share of errors from persistent faults, which need repair."""
    fleet = Fleet(spark, data_dir)
    return memory.fault_persistence(
        fleet.addressed_errors(), fleet.devices(), lasting, by
    )


def error_concentration(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 10, 20, 50, 100),
) -> DataFrame:
    """Compute the share of all errors from the top devices, modules and cells by error count."""
    return memory.compute_error_concentration(
        Fleet(spark, data_dir).addressed_errors(), percents
    )


def row_retirement_yield(
    spark: SparkSession, data_dir: str, *, after_errors: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Compare errors avoided with memory lost when retiring memory rows at each error threshold."""
    return memory.evaluate_row_retirement(
        Fleet(spark, data_dir).addressed_errors(), after_errors
    )


def repair_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = RULE_WINDOW,
    min_errors: int = RULE_MIN_ERRORS,
    length: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the top modules to replace per site and day, using data available that morning.

    Writes to ``output_dir/watchlist``, partitioned by date. A rerun overwrites only the partitions
    present in its output.
    """
    fleet = Fleet(spark, data_dir)
    watchlist = memory.repair_watchlist(
        fleet.addressed_errors(), fleet.devices(), window, min_errors, length
    )
    location = (
        resolve_output_location(spark, output_dir, "repair_watchlist") / "watchlist"
    )
    return write_by_day(watchlist, location.path, time="t").drop("day")
