"""Models of each device's daily history, limited to its fully observed UTC days."""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    DAY,
    bucket_index,
    day_index_to_date,
    ceil_bucket_index,
)
from faultcast.functions.numbers import sum_columns, zero_if_null
from faultcast.operators.relational import explode_variants, spread, union_all

_WORKING_STATES = ("quiet", "low", "high")


def _observed_day_ranges(devices: DataFrame) -> DataFrame:
    return devices.select(
        "device_id",
        ceil_bucket_index("observed_from", DAY).alias("start"),
        bucket_index("observed_to", DAY).alias("stop"),
    ).where(F.col("start") < F.col("stop"))


def _count_daily_events(events: DataFrame, count_col: str) -> DataFrame:
    day = bucket_index("ts", DAY).alias("day")
    return events.groupBy("device_id", day).agg(F.count("*").alias(count_col))


def error_level_segments(
    devices: DataFrame, errors: DataFrame, min_gain: int
) -> DataFrame:
    """Split each device's history into segments of stable error level using binary segmentation.

    A day's level is the bit length of its error count. A segment is split at the point that most
    reduces its sum of squared deviations, provided the reduction exceeds ``min_gain``. Devices
    without errors get a single segment and bypass the pandas UDF.
    """
    error_day = F.struct("day", "n", F.length(F.bin("n")).cast("bigint").alias("level"))
    daily_counts = _count_daily_events(errors, "n")
    error_days = daily_counts.groupBy("device_id").agg(
        F.collect_list(error_day).alias("busy")
    )

    @F.pandas_udf("array<bigint>")
    def find_boundaries(
        start: pd.Series, stop: pd.Series, days: pd.Series, levels: pd.Series
    ) -> pd.Series:
        def segment_history(start, stop, days, levels):
            level_by_day = dict(zip(days.tolist(), levels.tolist()))
            prefix_sums = [
                0,
                *accumulate(level_by_day.get(day, 0) for day in range(start, stop)),
            ]
            boundaries = [start, stop]
            pending = [(0, stop - start)]
            while pending:
                low, high = pending.pop()
                n = high - low
                total = prefix_sums[high] - prefix_sums[low]
                # Compare gains as integer fractions so that ties are detected exactly.
                best_split = None
                best_numerator = min_gain
                best_denominator = 1
                for size in range(1, n):
                    numerator = (
                        n * (prefix_sums[low + size] - prefix_sums[low]) - size * total
                    ) ** 2
                    denominator = n * size * (n - size)
                    if numerator * best_denominator > best_numerator * denominator:
                        best_split = low + size
                        best_numerator = numerator
                        best_denominator = denominator
                if best_split is not None:
                    boundaries.append(start + best_split)
                    pending += [(low, best_split), (best_split, high)]
            return sorted(boundaries)

        return pd.Series(
            list(map(segment_history, start, stop, days, levels)), dtype=object
        )

    start = F.col("first")
    stop = F.col("cuts")[F.col("index") + 1]

    def sum_over_segment(field: str) -> Column:
        segment_days = F.filter(
            "busy", lambda day: (day["day"] >= start) & (day["day"] < stop)
        )
        return zero_if_null(
            F.aggregate(
                segment_days[field], F.lit(0).cast("bigint"), lambda acc, x: acc + x
            )
        )

    histories = spread(_observed_day_ranges(devices), "device_id").join(
        error_days, "device_id", "left"
    )
    no_errors = F.col("busy").isNull()
    boundaries = find_boundaries("start", "stop", "busy.day", "busy.level")
    return (
        histories.where(~no_errors)
        .withColumn("cuts", boundaries)
        .union(histories.where(no_errors).withColumn("cuts", F.array("start", "stop")))
        .select(
            "*",
            F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias(
                "index", "first"
            ),
        )
        .select(
            "device_id",
            day_index_to_date(start).alias("first_day"),
            day_index_to_date(stop - 1).alias("last_day"),
            sum_over_segment("n").alias("n_errors"),
            (sum_over_segment("level") / (stop - start)).alias("mean_level"),
        )
    )


def _count_state_transitions(
    day_ranges: DataFrame,
    errors: DataFrame,
    failures: DataFrame,
    high_error_threshold: int,
) -> DataFrame:
    """Return rows whose ``count`` sums to the day-to-day transitions from ``state`` to ``next``.

    Most transitions are quiet to quiet, so these are derived by subtracting all other transitions
    from the total instead of being enumerated.
    """
    states = F.lit([*_WORKING_STATES, "failed"])
    rank = (
        F.when(F.col("tickets") > 0, 3)
        .when(F.col("n") >= high_error_threshold, 2)
        .otherwise(1)
    )
    day = F.col("day")
    endpoints = [
        {"day": day, "state": rank, "next": 0},
        {"day": day - 1, "state": 0, "next": rank},
    ]
    non_quiet = (
        union_all(
            [_count_daily_events(errors, "n"), _count_daily_events(failures, "tickets")]
        )
        .select("device_id", explode_variants(endpoints))
        .groupBy("device_id", "day")
        .agg(states[F.max("state")].alias("state"), states[F.max("next")].alias("next"))
        .join(day_ranges, "device_id")
        .where((day >= F.col("start")) & (day + 1 < F.col("stop")))
    )
    quiet_transition = {"state": "quiet", "next": "quiet"}
    baseline = [quiet_transition | {"count": F.col("stop") - F.col("start") - 1}]
    correction = [
        {"state": F.col("state"), "next": F.col("next"), "count": 1},
        quiet_transition | {"count": -1},
    ]
    return union_all(
        [
            day_ranges.select(explode_variants(baseline)),
            non_quiet.select(explode_variants(correction)),
        ]
    )


def forecast_failure_probability(
    devices: DataFrame,
    errors: DataFrame,
    failures: DataFrame,
    high_error_threshold: int,
    max_days: int,
) -> DataFrame:
    """Estimate the probability of failure within 1 to ``max_days`` days for each health state.

    A day's state is failed if it has a failure, and otherwise quiet, low or high by error count.
    A Markov chain is estimated from the fleet's day-to-day transitions. The failed state and any
    state with no observed outgoing transitions are absorbing.
    """
    transitions = _count_state_transitions(
        _observed_day_ranges(devices), errors, failures, high_error_threshold
    )
    states = (*_WORKING_STATES, "failed")

    def count_transitions(src: str, dst: str) -> Column:
        count = F.when((F.col("state") == src) & (F.col("next") == dst), F.col("count"))
        return zero_if_null(F.sum(count)).alias(f"{src}_{dst}")

    totals = {
        src: sum_columns(F.col(f"{src}_{dst}") for dst in states)
        for src in _WORKING_STATES
    }
    matrix = transitions.agg(
        *(count_transitions(src, dst) for src in _WORKING_STATES for dst in states)
    ).withColumns(totals)

    def advance_one_day(risk: Column, _: Column) -> Column:
        def compute_state_risk(src: str) -> Column:
            later_failures = sum_columns(
                F.col(f"{src}_{dst}") * risk[dst] for dst in _WORKING_STATES
            )
            return zero_if_null(
                F.try_divide(F.col(f"{src}_failed") + later_failures, F.col(src))
            ).alias(src)

        return F.struct(*map(compute_state_risk, _WORKING_STATES))

    initial_risk = F.struct(*(F.lit(0.0).alias(src) for src in _WORKING_STATES))
    horizon = F.col("horizon_days")
    forecasts = [
        {
            "state": src,
            "horizon_days": horizon,
            "n_moves": F.col(src),
            "p_failure": F.col("risk")[src],
        }
        for src in _WORKING_STATES
    ]
    return (
        matrix.withColumn(
            "horizon_days", F.explode(F.sequence(F.lit(1), F.lit(max_days)))
        )
        .withColumn(
            "risk",
            F.aggregate(F.sequence(F.lit(1), horizon), initial_risk, advance_one_day),
        )
        .select(explode_variants(forecasts))
        .where(F.col("n_moves") > 0)
    )
