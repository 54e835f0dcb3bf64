"""Analysis of error activity before and after each failure.

Failures must be unique by device and timestamp, and are identified by ``failure_id``. Window counts
come from running totals rather than a join to individual errors, so the cost per device scales with
the sum of its failure and error counts instead of their product.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, bucket_index, to_micros, add_duration
from faultcast.functions.numbers import zero_if_null
from faultcast.operators.features import error_count_name
from faultcast.operators.neighbours import find_nearest_neighbours
from faultcast.operators.ordered import MergeableAggregate, add_asof_aggregates
from faultcast.operators.relational import explode_variants, union_all
from faultcast.operators.timing import detect_bursts
from faultcast.sources.schemas import (
    CELL_KEYS,
    MEMORY_COLUMN_KEYS,
    MEMORY_ROW_KEYS,
    MODULE_KEYS,
)
from faultcast.sources.workspace import materialize

_FAILURE_KEYS = ("device_id", "ts", "failure_id")
_ZERO_DURATION = timedelta(0)


def _filter_errors_near_failures(
    failures: DataFrame, errors: DataFrame, window: timedelta
) -> DataFrame:
    """Return deduplicated errors on days overlapping their device's pre-failure ``window``."""
    days = F.sequence(
        bucket_index(add_duration("ts", -window), DAY), bucket_index("ts", DAY)
    )
    device_days = failures.select("device_id", F.explode(days).alias("day")).distinct()
    errors_with_day = errors.withColumn("day", bucket_index("ts", DAY))
    nearby_errors = errors_with_day.join(
        device_days, ["device_id", "day"], "left_semi"
    ).drop("day")
    return materialize(nearby_errors.distinct().drop("event_id"))


def _explode_window_boundaries(windows: Sequence[timedelta]) -> Column:
    """Explode a failure into one row per boundary ``t``: the failure time and each window start."""
    return explode_variants(
        {"back": to_micros(w), "t": add_duration("ts", -w)}
        for w in (_ZERO_DURATION, *windows)
    )


def _value_at_boundary(column: str, lookback: timedelta = _ZERO_DURATION) -> Column:
    return F.max(F.when(F.col("back") == to_micros(lookback), F.col(column)))


def _count_active_in_window(
    window: timedelta, started_col: str, ended_col: str
) -> Column:
    """Subtract the running count ended before the window from that started before the failure."""
    return zero_if_null(_value_at_boundary(started_col)) - zero_if_null(
        _value_at_boundary(ended_col, window)
    )


def failure_precursors(
    failures: DataFrame, errors: DataFrame, windows: Sequence[timedelta]
) -> DataFrame:
    """Count the device's deduplicated errors in each lookback window before each failure.

    For the longest window, also returns the first and last error timestamps and ``suspect_dimm``,
    the non-null module with the most errors. Ties are broken by the lowest ``dimm``.
    """
    max_window = max(windows)
    nearby_errors = _filter_errors_near_failures(
        failures, errors.select("event_id", *MODULE_KEYS, "ts"), max_window
    )
    probes = (
        failures.select(*_FAILURE_KEYS)
        .join(
            materialize(nearby_errors.select(*MODULE_KEYS).distinct()),
            "device_id",
            "left",
        )
        .select("*", _explode_window_boundaries(windows))
    )
    running_totals = add_asof_aggregates(
        probes,
        nearby_errors,
        MODULE_KEYS,
        before={
            "seen": MergeableAggregate(F.sum, F.lit(1)),
            "previous": MergeableAggregate(F.max, "ts"),
        },
        onward={"next": MergeableAggregate(F.min, "ts")},
    )

    counts = {
        error_count_name(window): _count_active_in_window(window, "seen", "seen")
        for window in windows
    }
    module_stats = running_totals.groupBy(*_FAILURE_KEYS, "dimm").agg(
        *(count.alias(name) for name, count in counts.items()),
        _value_at_boundary("next", max_window).alias("first"),
        _value_at_boundary("previous").alias("last"),
    )
    n_errors = F.col(error_count_name(max_window))
    suspect_sort_key = F.when(
        (n_errors > 0) & F.col("dimm").isNotNull(), F.struct(-n_errors, "dimm")
    )
    return module_stats.groupBy(*_FAILURE_KEYS).agg(
        *(F.sum(name).alias(name) for name in counts),
        F.min(F.when(n_errors > 0, F.col("first"))).alias("first_error_ts"),
        F.max(F.when(n_errors > 0, F.col("last"))).alias("last_error_ts"),
        F.min(suspect_sort_key)["dimm"].alias("suspect_dimm"),
    )


def repair_outcomes(
    failures: DataFrame,
    errors: DataFrame,
    devices: DataFrame,
    window: timedelta,
    max_cured_ratio: float,
) -> DataFrame:
    """Classify each repair by the device's error counts in the ``window`` before and after failure.

    Errors at the failure time count as after. ``outcome`` is "unrelated" if there were no errors
    before, "cured" if the after/before ratio is at most ``max_cured_ratio``, and "persisting"
    otherwise. It is null unless the device was observed for the full window after the failure.
    """
    window_ends = failures.select(*_FAILURE_KEYS).withColumn(
        "ts", add_duration("ts", window)
    )
    nearby_errors = _filter_errors_near_failures(
        window_ends, errors.select("event_id", "device_id", "ts"), 2 * window
    )
    probes = window_ends.select("*", _explode_window_boundaries([window, 2 * window]))
    n_after, n_total = (
        _count_active_in_window(span, "seen", "seen") for span in (window, 2 * window)
    )
    counts = (
        add_asof_aggregates(
            probes,
            nearby_errors,
            ["device_id"],
            before={"seen": MergeableAggregate(F.sum, F.lit(1))},
        )
        .groupBy(*_FAILURE_KEYS)
        .agg((n_total - n_after).alias("errors_before"), n_after.alias("errors_after"))
    )
    outcome = (
        F.when(F.col("errors_before") == 0, "unrelated")
        .when(
            F.col("errors_after") / F.col("errors_before") <= max_cured_ratio, "cured"
        )
        .otherwise("persisting")
    )
    is_fully_observed = F.col("ts") <= F.col("observed_to")
    return (
        counts.join(devices, "device_id", "left")
        .select(*counts.columns, F.when(is_fully_observed, outcome).alias("outcome"))
        .withColumn("ts", add_duration("ts", -window))
    )


def build_failure_profiles(
    failures: DataFrame, errors: DataFrame, window: timedelta, recent_window: timedelta
) -> DataFrame:
    """Build an error profile for each failure that has errors in the preceding ``window``.

    ``n_errors`` counts errors in ``window`` and ``n_recent`` those in ``recent_window``; ``n_rows``
    and ``n_cols`` count the distinct memory rows and columns affected. Each memory row's errors are
    grouped into bursts with gaps of at most ``window``, so the row has an error in a window if and
    only if one of its bursts overlaps that window.
    """
    nearby_errors = _filter_errors_near_failures(
        failures, errors.select("event_id", *CELL_KEYS, "ts"), window
    )
    markers = [nearby_errors.select("device_id", "ts", F.lit("error").alias("mark"))]
    for axis, address_keys in (("row", MEMORY_ROW_KEYS), ("col", MEMORY_COLUMN_KEYS)):
        endpoints = [
            {"ts": F.col(f"{endpoint}_ts"), "mark": f"{endpoint}_of_{axis}"}
            for endpoint in ("first", "last")
        ]
        markers.append(
            detect_bursts(nearby_errors, window, keys=address_keys).select(
                "device_id", explode_variants(endpoints)
            )
        )

    marker_counts = {
        marker: MergeableAggregate(F.sum, F.when(F.col("mark") == marker, 1))
        for marker in (
            "error",
            "first_of_row",
            "last_of_row",
            "first_of_col",
            "last_of_col",
        )
    }
    probes = failures.select(
        *_FAILURE_KEYS, _explode_window_boundaries([recent_window, window])
    )
    return (
        add_asof_aggregates(
            probes, union_all(markers), ["device_id"], before=marker_counts
        )
        .groupBy(*_FAILURE_KEYS)
        .agg(
            _count_active_in_window(window, "error", "error").alias("n_errors"),
            _count_active_in_window(recent_window, "error", "error").alias("n_recent"),
            _count_active_in_window(window, "first_of_row", "last_of_row").alias(
                "n_rows"
            ),
            _count_active_in_window(window, "first_of_col", "last_of_col").alias(
                "n_cols"
            ),
        )
        .filter(F.col("n_errors") > 0)
    )


def similar_failures(
    profiles: DataFrame, k: int, tolerance: float, slack: float
) -> DataFrame:
    """Find the ``k`` most similar failures on other devices for each failure.

    Compares the output of :func:`build_failure_profiles` on a log scale. Each distance exceeds the
    optimum by at most the absolute error ``tolerance`` plus the relative error ``slack``.
    """
    axes = [column for column in profiles.columns if column not in _FAILURE_KEYS]
    points = profiles.withColumns({axis: F.log1p(axis) for axis in axes})
    neighbours = find_nearest_neighbours(
        points, "failure_id", "device_id", axes, k, tolerance=tolerance, slack=slack
    )
    return neighbours.withColumnRenamed("neighbour", "similar_failure_id")
