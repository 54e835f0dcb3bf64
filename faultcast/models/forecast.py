"""Weekly failure forecasts for planning spare parts and staff."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, WEEK, to_micros, add_duration, utc_date
from faultcast.functions.numbers import sum_columns, zero_if_null
from faultcast.operators.features import add_error_counts
from faultcast.operators.relational import spread
from faultcast.operators.trailing import (
    attach_features,
    event_count,
    compute_trailing_aggregates,
)

# A device's risk tier is the number of these thresholds met by its trailing 3-day error count.
_TIER_EDGES = (1, 3, 10, 30, 100)


def weekly_failure_forecast(
    devices: DataFrame,
    errors: DataFrame,
    failures: DataFrame,
    group_col: str,
    week_starts: Sequence[datetime],
    history_weeks: int = 4,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` failures per group, for weeks starting at midnight UTC.

    At the start of each week, devices are bucketed into risk tiers by recent error count. Each
    tier's weekly failure rate is estimated from earlier weeks across the whole fleet, which is
    equivalent to a Poisson regression on tier. A group's forecast is the sum of its devices'
    rates. Pooling lets small sites benefit from the data of larger ones.
    """
    origins = {
        start - lag * WEEK for start in week_starts for lag in range(history_weeks + 1)
    }
    device_weeks = spread(devices, "device_id").withColumn(
        "t", F.explode(F.lit(sorted(origins)))
    )
    past_week_failures = compute_trailing_aggregates(
        failures, {"actual": event_count(WEEK)}
    )
    next_week_failures = past_week_failures.withColumn("t", add_duration("t", -WEEK))
    device_weeks = add_error_counts(device_weeks, errors, [3 * DAY])
    device_weeks = attach_features(device_weeks, next_week_failures, counts=["actual"])

    # Unobserved devices can still fail, so they are grouped into a separate null tier.
    is_observed = (F.col("observed_from") <= F.col("t")) & (
        F.col("t") < F.col("observed_to")
    )
    thresholds_met = sum_columns(
        (F.col("errors_3d") >= edge).cast("int") for edge in _TIER_EDGES
    )
    tier = F.when(is_observed, thresholds_met)
    tier_counts = device_weeks.groupBy(group_col, "t", tier.alias("tier")).agg(
        F.count("*").alias("n"), F.sum("actual").alias("actual")
    )
    history_window = (
        Window.partitionBy("tier")
        .orderBy(F.unix_micros("t"))
        .rangeBetween(Window.unboundedPreceding, -to_micros(WEEK))
    )
    rate = zero_if_null(
        F.sum("actual").over(history_window) / F.sum("n").over(history_window)
    )
    return (
        tier_counts.withColumn("forecast", F.col("n") * rate)
        .filter(F.col("t").isin(*week_starts))
        .groupBy(group_col, utc_date("t").alias("week_start"))
        .agg(
            F.sum(F.when(F.col("tier").isNotNull(), F.col("n")).otherwise(0)).alias(
                "n_devices"
            ),
            F.sum("actual").alias("actual"),
            F.sum("forecast").alias("forecast"),
        )
    )
