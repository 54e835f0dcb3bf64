"""Jobs that compute and monitor features for each device and prediction time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from faultcast.functions.clock import DAY, WEEK, utc_datetime
from faultcast.operators import features, samples
from faultcast.operators.samples import DAILY_GRID, Grid
from faultcast.plans.defaults import RULE_MIN_ERRORS, RULE_WINDOW
from faultcast.sources.fleet import Fleet


def sample_grid(
    spark: SparkSession, data_dir: str, *, grid: Grid = DAILY_GRID
) -> DataFrame:
    """Generate prediction times for every device, including devices with no events."""
    return samples.build_sample_grid(Fleet(spark, data_dir).devices(), grid).select(
        "device_id", "t"
    )


def trailing_features(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[timedelta] = (DAY, 3 * DAY, WEEK, 2 * WEEK),
) -> DataFrame:
    """Count each device's errors over the given trailing windows."""
    errors = Fleet(spark, data_dir).errors()
    return features.add_error_counts(sample_grid(spark, data_dir), errors, windows)


def last_event_asof(
    spark: SparkSession, data_dir: str, *, tolerance: timedelta = DAY
) -> DataFrame:
    """As-of join each sample to its latest prior error within ``tolerance``, and add its age."""
    errors = Fleet(spark, data_dir).errors(keep_copies=True)
    latest_errors = features.add_last_event(
        sample_grid(spark, data_dir), errors, tolerance, columns=["event_id", "dimm"]
    )
    return latest_errors.select(
        "device_id", "t", "last_event_id", "last_ts", "last_dimm", "age_s"
    )


def spatial_features(
    spark: SparkSession, data_dir: str, *, window: timedelta = WEEK
) -> DataFrame:
    """Measure each device's recent error spread across modules, banks, rows, columns and cells."""
    fleet = Fleet(spark, data_dir)
    error_spread = features.add_error_spread(
        sample_grid(spark, data_dir), fleet.addressed_errors(keep_copies=True), window
    )
    return features.add_max_cell_errors(error_spread, fleet.addressed_errors(), window)


def telemetry_features(
    spark: SparkSession, data_dir: str, *, window: timedelta = 3 * DAY
) -> DataFrame:
    """Summarise each device's recent system events, temperatures and time since last reboot."""
    fleet = Fleet(spark, data_dir)
    events_with_duplicates = fleet.events(keep_copies=True)
    df = sample_grid(spark, data_dir)
    df = features.add_hours_since(df, events_with_duplicates, "reboot")
    df = features.add_telemetry_summary(
        df, fleet.events(), window, ["kernel", "throttle"]
    )
    return features.add_distinct_code_count(df, events_with_duplicates, window).select(
        "device_id",
        "t",
        "n_kernel",
        "n_throttle",
        "n_codes",
        "temp_mean",
        "temp_max",
        "hours_since_reboot",
    )


def decayed_error_load(
    spark: SparkSession, data_dir: str, *, half_lives: Sequence[timedelta] = (DAY, WEEK)
) -> DataFrame:
    """Compute exponentially decayed error counts over each device's full history."""
    errors = Fleet(spark, data_dir).errors()
    return features.add_decayed_load(sample_grid(spark, data_dir), errors, half_lives)


def rate_anomalies(
    spark: SparkSession, data_dir: str, *, history: int = 7, z: float = 3.0
) -> DataFrame:
    """Flag days on which a device's error count spikes above its own recent baseline."""
    daily_counts = trailing_features(spark, data_dir, windows=[DAY])
    return features.flag_rate_anomalies(
        daily_counts, features.error_count_name(DAY), history, z
    )


def late_arrival_feature_skew(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = RULE_WINDOW,
    min_errors: int = RULE_MIN_ERRORS,
) -> DataFrame:
    """Measure the skew between live and backfilled error counts caused by late-arriving rows."""
    errors = Fleet(spark, data_dir).errors()
    return features.late_arrival_skew(
        sample_grid(spark, data_dir), errors, window, min_errors
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = RULE_WINDOW,
    bin_edges: Sequence[int] = (1, 3, 10, 100),
    baseline_end: datetime = utc_datetime(2024, 1, 15),
) -> DataFrame:
    """Measure drift in the error count distribution per hardware model and week."""
    fleet = Fleet(spark, data_dir)
    error_counts = features.add_error_counts(
        samples.build_sample_grid(fleet.devices()), fleet.errors(), [window]
    )
    count_col = features.error_count_name(window)
    return features.weekly_drift(
        error_counts, count_col, bin_edges, baseline_end, "model"
    )
