"""Feature sets used to train the failure models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, HOUR, WEEK, elapsed
from faultcast.operators.features import (
    SPREAD_MEASURES,
    add_error_spread,
    add_telemetry_summary,
    error_count_name,
)
from faultcast.operators.trailing import (
    TrailingAggregate,
    attach_features,
    event_count,
    compute_trailing_aggregates,
)

_WINDOWS = (DAY, 3 * DAY, WEEK, 2 * WEEK)
_EVENT_KINDS = ("error", "kernel", "throttle", "reboot")

VOLUME_FEATURES = (
    *map(error_count_name, _WINDOWS),
    "growth_1d",
    "growth_3d",
    "hours_since_first_error",
    "hours_since_last_error",
)
SPREAD_FEATURES = ("n_rows", "n_cols", "n_cells")
TELEMETRY_FEATURES = (*(f"n_{kind}" for kind in _EVENT_KINDS), "temp_mean", "temp_max")


def add_volume_features(samples: DataFrame, errors: DataFrame) -> DataFrame:
    """Add error count, recency and growth features over the trailing two weeks."""
    count_aggs = {error_count_name(window): event_count(window) for window in _WINDOWS}
    timestamp_aggs = {
        "first": TrailingAggregate(F.min, "ts", max(_WINDOWS)),
        "last": TrailingAggregate(F.max, "ts", max(_WINDOWS)),
    }
    history = compute_trailing_aggregates(errors, count_aggs | timestamp_aggs)
    derived_cols = {
        "growth_1d": F.col("errors_1d") / (F.col("errors_7d") + 1),
        "growth_3d": F.col("errors_3d") / (F.col("errors_14d") + 1),
        **{
            f"hours_since_{name}_error": elapsed(name, "t", HOUR)
            for name in timestamp_aggs
        },
    }
    enriched = attach_features(samples, history, counts=list(count_aggs))
    return enriched.withColumns(derived_cols).drop(*timestamp_aggs)


def add_spread_features(samples: DataFrame, addressed_errors: DataFrame) -> DataFrame:
    """Add counts of the distinct memory rows, columns and cells with errors in the trailing week."""
    measures = {name: SPREAD_MEASURES[name] for name in SPREAD_FEATURES}
    return add_error_spread(samples, addressed_errors, WEEK, measures)


def add_telemetry_features(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Add system event counts and temperature statistics over the trailing three days."""
    return add_telemetry_summary(samples, events, 3 * DAY, _EVENT_KINDS)
