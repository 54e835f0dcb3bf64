"""End-to-end backtests of how well error-count rules predict a failure in the following week."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, utc_datetime
from faultcast.operators.alarms import add_rule_scores
from faultcast.operators.evaluation import classification_metrics
from faultcast.operators.features import add_error_counts, error_count_name
from faultcast.operators.logs import parse_log_lines
from faultcast.operators.samples import (
    DAILY_GRID,
    NEXT_WEEK_RANGE,
    Grid,
    LabelRange,
    build_labelled_grid,
)
from faultcast.plans.defaults import RULE_MIN_ERRORS, RULE_WINDOW
from faultcast.sources.adapters import customers_as_devices, split_error_events
from faultcast.sources.fleet import Fleet
from faultcast.sources.workspace import materialize, resolve_output_location


def rule_backtest_by_model(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = RULE_WINDOW,
    min_errors: int = RULE_MIN_ERRORS,
    grid: Grid = DAILY_GRID,
    label_range: LabelRange = NEXT_WEEK_RANGE,
) -> DataFrame:
    """Backtest an error-count rule (default: three errors in three days) per hardware model."""
    fleet = Fleet(spark, data_dir)
    samples = build_labelled_grid(fleet.devices(), fleet.tickets(), grid, label_range)
    report = _run_backtest(
        samples, fleet.errors(), {window: min_errors}, [1.0], ["model"], grid
    )
    return report.drop("threshold")


def event_table_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    observed_from: datetime = utc_datetime(2024, 1, 1),
    observed_to: datetime = utc_datetime(2024, 1, 31),
    fatal_value: float = 150.0,
) -> DataFrame:
    """Backtest the default rule on a generic event table.

    Customers are mapped to devices and segments to hardware models.
    """
    fleet = Fleet(spark, data_dir)
    events = fleet.table("events")
    devices = customers_as_devices(
        fleet.table("customer"), events, observed_from, observed_to
    )
    errors, failures = split_error_events(events, fatal_value)
    rule = {RULE_WINDOW: RULE_MIN_ERRORS}
    report = _run_backtest(
        build_labelled_grid(devices, failures), errors, rule, [1.0], ["model"]
    )
    return report.drop("threshold")


def raw_log_backtest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backtest two error-count rules directly on raw console logs.

    Threshold 0.5 flags devices that meet either rule; 1.0 requires both. Lines that fail to parse
    are written to ``output_dir/unparsed``.
    """
    fleet = Fleet(spark, data_dir)
    output = resolve_output_location(spark, output_dir, "raw_log_backtest")
    raw_logs = fleet.table("log_lines")
    parse_failed = ~F.col("parsed")
    # Materialize the error fields and the unparsed lines together so the logs are parsed only once.
    errors_and_unparsed = materialize(
        parse_log_lines(raw_logs)
        .filter(parse_failed | (F.col("kind") == "error"))
        .withColumn("line", F.when(parse_failed, F.col("line")))
        .select(*raw_logs.columns, "parsed", "device_id", "ts")
        .distinct()
    )
    unparsed = errors_and_unparsed.filter(parse_failed).select(*raw_logs.columns)
    unparsed.write.mode("overwrite").parquet((output / "unparsed").path)

    errors = errors_and_unparsed.filter(~parse_failed)
    samples = build_labelled_grid(fleet.devices(), fleet.tickets())
    report = _run_backtest(
        samples, errors, {DAY: 1, RULE_WINDOW: RULE_MIN_ERRORS}, [0.5, 1.0], []
    )
    return report.drop("precision", "recall")


def _run_backtest(
    samples: DataFrame,
    errors: DataFrame,
    min_errors: Mapping[timedelta, int],
    thresholds: Sequence[float],
    by: Sequence[str],
    grid: Grid = DAILY_GRID,
) -> DataFrame:
    error_counts = add_error_counts(samples, errors, list(min_errors), step=grid.step)
    rules = {
        error_count_name(window): min_count for window, min_count in min_errors.items()
    }
    return classification_metrics(add_rule_scores(error_counts, rules), thresholds, by)
