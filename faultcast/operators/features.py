"""Point-in-time features for grid samples. To avoid leakage, only data before ``t`` is used."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    bucket_index,
    bucket_start,
    duration_label,
    elapsed,
    add_duration,
    week_start,
)
from faultcast.functions.numbers import sum_columns, is_finite, zero_if_null
from faultcast.operators.trailing import (
    TrailingAggregate,
    attach_features,
    forward_fill,
    event_count,
    compute_trailing_aggregates,
    count_trailing_distinct,
    compute_trailing_value_stats,
)

# Maps each spread feature to the address columns used for its distinct count.
SPREAD_MEASURES = {
    "n_dimms": ("dimm",),
    "n_banks": ("dimm", "bank"),
    "n_rows": ("dimm", "bank", "row_id"),
    "n_cols": ("dimm", "bank", "col_id"),
    "n_cells": ("dimm", "bank", "row_id", "col_id"),
}


def add_error_counts(
    samples: DataFrame,
    errors: DataFrame,
    windows: Sequence[timedelta],
    *,
    step: timedelta = DAY,
    key: str = "device_id",
    time: str = "ts",
) -> DataFrame:
    """Add the number of errors in each trailing window, as ``errors_1d``, ``errors_6h`` etc."""
    features = {error_count_name(window): event_count(window) for window in windows}
    counts = compute_trailing_aggregates(
        errors, features, step=step, keys=[key], time=time
    )
    return attach_features(samples, counts, counts=list(features), key=key)


def error_count_name(window: timedelta) -> str:
    """Return the column name that :func:`add_error_counts` uses for ``window``."""
    return f"errors_{duration_label(window)}"


def add_last_event(
    samples: DataFrame,
    events: DataFrame,
    tolerance: timedelta,
    *,
    columns: Sequence[str] = (),
    step: timedelta = DAY,
    key: str = "device_id",
    time: str = "ts",
) -> DataFrame:
    """As-of join the latest event in ``[t - tolerance, t)`` as ``last_<column>`` and ``age_s``.

    Timestamp ties are broken by the highest values of ``columns``, compared in order.
    """
    n_steps = -(-tolerance // step)
    event = F.struct(time, *columns) if columns else F.col(time)
    latest = compute_trailing_aggregates(
        events,
        {"latest": TrailingAggregate(F.max, event, n_steps * step)},
        step=step,
        keys=[key],
        time=time,
    )
    last_time = F.col("latest")[time] if columns else F.col("latest")
    recent = latest.filter(last_time >= add_duration("t", -tolerance)).select(
        key,
        "t",
        last_time.alias(f"last_{time}"),
        *(F.col("latest")[column].alias(f"last_{column}") for column in columns),
        elapsed(last_time, "t", SECOND).alias("age_s"),
    )
    return attach_features(samples, recent, key=key)


def add_error_spread(
    samples: DataFrame,
    errors: DataFrame,
    window: timedelta,
    measures: Mapping[str, Sequence[str]] = SPREAD_MEASURES,
    *,
    step: timedelta = DAY,
) -> DataFrame:
    """Add distinct counts of modules, banks, rows, columns and cells with errors in the window."""
    distinct_counts = count_trailing_distinct(errors, measures, window, step=step)
    return attach_features(samples, distinct_counts, counts=list(measures))


def add_max_cell_errors(
    samples: DataFrame, errors: DataFrame, window: timedelta, *, step: timedelta = DAY
) -> DataFrame:
    """Add ``max_cell_errors``, the maximum per-cell error count in the window."""
    cell_stats = compute_trailing_value_stats(
        errors, ["device_id"], SPREAD_MEASURES["n_cells"], window, step=step
    )
    max_counts = cell_stats.select(
        "device_id", "t", F.col("most_per_value").alias("max_cell_errors")
    )
    return attach_features(samples, max_counts, counts=["max_cell_errors"])


def add_telemetry_summary(
    samples: DataFrame,
    events: DataFrame,
    window: timedelta,
    kinds: Sequence[str] = (),
    *,
    step: timedelta = DAY,
) -> DataFrame:
    """Add ``n_<kind>`` for each kind, and ``temp_mean`` and ``temp_max`` of the finite readings."""
    temperature = F.when((F.col("kind") == "temp") & is_finite("value"), F.col("value"))
    count_aggs = {
        f"n_{kind}": TrailingAggregate(F.sum, F.when(F.col("kind") == kind, 1), window)
        for kind in kinds
    }
    temperature_aggs = {
        "temp_sum": TrailingAggregate(F.sum, temperature, window),
        "temp_count": TrailingAggregate(
            F.sum, F.when(temperature.isNotNull(), 1), window
        ),
        "temp_max": TrailingAggregate(F.max, temperature, window),
    }
    relevant_events = events.filter(F.col("kind").isin("temp", *kinds))
    summary = compute_trailing_aggregates(
        relevant_events, count_aggs | temperature_aggs, step=step
    ).select(
        "device_id",
        "t",
        *count_aggs,
        (F.col("temp_sum") / F.col("temp_count")).alias("temp_mean"),
        "temp_max",
    )
    return attach_features(samples, summary, counts=list(count_aggs))


def add_distinct_code_count(
    samples: DataFrame, events: DataFrame, window: timedelta, *, step: timedelta = DAY
) -> DataFrame:
    """Add ``n_codes``, the number of distinct event codes in the window."""
    events_with_code = events.filter(F.col("code").isNotNull())
    code_counts = count_trailing_distinct(
        events_with_code, {"n_codes": ["code"]}, window, step=step
    )
    return attach_features(samples, code_counts, counts=["n_codes"])


def add_hours_since(
    samples: DataFrame, events: DataFrame, kind: str, *, step: timedelta = DAY
) -> DataFrame:
    """Add ``hours_since_<kind>``, the age of the latest event of that kind.

    The lookback is unbounded. The value is null if there is no earlier event.
    """
    latest = (
        events.filter(F.col("kind") == kind)
        .groupBy("device_id", _next_grid_time(step).alias("t"))
        .agg(F.max("ts").alias("_latest"))
    )
    filled = forward_fill(samples, latest, "_latest")
    return filled.withColumn(f"hours_since_{kind}", elapsed("_latest", "t", HOUR)).drop(
        "_latest"
    )


def add_decayed_load(
    samples: DataFrame,
    errors: DataFrame,
    half_lives: Sequence[timedelta],
    *,
    step: timedelta = DAY,
) -> DataFrame:
    """Add ``load_<half-life>``: the sum of ``0.5 ** (age / half-life)`` over all earlier errors.

    A running sum of growing exponentials would overflow over long time ranges, so the load is
    accumulated in order over each device's grid steps with errors, applying decay between them.
    """
    loads = {f"load_{duration_label(half_life)}": half_life for half_life in half_lives}

    def apply_decay(state: Column, name: str, as_of: Column) -> Column:
        return zero_if_null(
            state[name] * F.pow(0.5, elapsed(state["t"], as_of, loads[name]))
        )

    def append_state(acc: Column, delta: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        totals = [
            (delta[name] + apply_decay(previous, name, delta["t"])).alias(name)
            for name in loads
        ]
        return F.array_append(acc, F.struct(delta["t"].alias("t"), *totals))

    step_end = _next_grid_time(step)
    step_loads = errors.groupBy("device_id", step_end.alias("t")).agg(
        *(
            F.sum(F.pow(0.5, elapsed("ts", step_end, half_life))).alias(name)
            for name, half_life in loads.items()
        )
    )
    # Each device has at most one row per grid step, so the time range bounds the array size.
    histories = step_loads.groupBy("device_id").agg(
        F.sort_array(F.collect_list(F.struct("t", *loads))).alias("steps")
    )
    empty_states = F.array().cast(histories.schema["steps"].dataType.simpleString())
    states = histories.select(
        "device_id",
        F.explode(F.aggregate("steps", empty_states, append_state)).alias("_state"),
    )
    filled = forward_fill(samples, states.withColumn("t", F.col("_state.t")), "_state")
    current_loads = {
        name: apply_decay(F.col("_state"), name, F.col("t")) for name in loads
    }
    return filled.withColumns(current_loads).drop("_state")


def _next_grid_time(step: timedelta) -> Column:
    return bucket_start(bucket_index("ts", step) + 1, step)


def flag_rate_anomalies(
    samples: DataFrame, column: str, n_lags: int, z: float, *, key: str = "device_id"
) -> DataFrame:
    """Flag counts with a z-score of at least ``z`` relative to the previous ``n_lags`` samples.

    Adds ``history_mean``, ``history_sd`` and ``is_anomaly``, which is null if the history is too
    short or constant. The comparison is squared and uses integer arithmetic, so rounding errors
    cannot exclude a count exactly at the threshold.
    """
    if n_lags < 2:
        raise ValueError("a deviation needs a history of at least 2 samples")
    window_spec = Window.partitionBy(key).orderBy("t")
    lag_cols = [f"_past_{lag}" for lag in range(1, n_lags + 1)]
    lagged = samples.withColumns(
        {
            name: F.lag(column, lag).over(window_spec)
            for lag, name in enumerate(lag_cols, start=1)
        }
    )

    def square(count: Column) -> Column:
        return count.cast("decimal(18, 0)") * count.cast("decimal(18, 0)")

    total = sum_columns(map(F.col, lag_cols))
    has_variance = F.least(*lag_cols) < F.greatest(*lag_cols)
    scaled_variance = n_lags * sum_columns(
        square(F.col(name)) for name in lag_cols
    ) - square(total)
    scaled_deviation = n_lags * F.col(column) - total
    z_squared = Fraction(str(z)) ** 2
    meets_threshold = square(scaled_deviation) * (
        (n_lags - 1) * z_squared.denominator
    ) >= F.col("_scatter") * (n_lags * z_squared.numerator)
    variance = zero_if_null(F.col("_scatter").cast("double")) / (n_lags * (n_lags - 1))
    return lagged.withColumn("_scatter", F.when(has_variance, scaled_variance)).select(
        *samples.columns,
        (total / n_lags).alias("history_mean"),
        F.when(total.isNotNull(), F.sqrt(variance)).alias("history_sd"),
        F.when(
            F.col("_scatter").isNotNull(), (scaled_deviation >= 0) & meets_threshold
        ).alias("is_anomaly"),
    )


def late_arrival_skew(
    samples: DataFrame,
    errors: DataFrame,
    window: timedelta,
    min_errors: int,
    *,
    step: timedelta = DAY,
) -> DataFrame:
    """Measure how much live error counts undercount at each grid time due to late-arriving data."""
    features = {
        "hindsight": event_count(window),
        "live": event_count(window, "received_at"),
    }
    counts = compute_trailing_aggregates(errors, features, step=step)
    final_count = F.col("hindsight")
    live_count = F.col("live")
    return (
        attach_features(samples, counts, counts=list(features))
        .groupBy("t")
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(final_count != live_count).alias("n_changed"),
            F.sum(final_count - live_count).alias("n_missed_errors"),
            F.count_if((final_count >= min_errors) & (live_count < min_errors)).alias(
                "n_missed_flags"
            ),
        )
    )


def weekly_drift(
    samples: DataFrame,
    column: str,
    bin_edges: Sequence[float],
    baseline_end: datetime,
    by: str,
) -> DataFrame:
    """Compute a feature's population stability index against its baseline, per group and week.

    Each edge is the inclusive lower bound of a bin. Add-one smoothing keeps the index finite
    when a bin is empty.
    """
    bins = [f"bin_{index}" for index in range(len(bin_edges) + 1)]
    bin_index = sum_columns((F.col(column) >= edge).cast("int") for edge in bin_edges)
    week = F.when(F.col("t") >= F.lit(baseline_end), week_start("t"))
    histograms = samples.groupBy(by, week.alias("week_start")).agg(
        F.count("*").alias("n_week"),
        *(
            F.count_if(bin_index == index).alias(name)
            for index, name in enumerate(bins)
        ),
    )

    def baseline_count(name: str) -> Column:
        baseline_value = F.when(F.col("week_start").isNull(), F.col(name)).otherwise(0)
        return F.sum(baseline_value).over(Window.partitionBy(by))

    def psi_term(name: str) -> Column:
        actual = (F.col(name) + 1) / (F.col("n_week") + len(bins))
        expected = (baseline_count(name) + 1) / (baseline_count("n_week") + len(bins))
        return (actual - expected) * F.log(actual / expected)

    return histograms.select(
        by,
        "week_start",
        baseline_count("n_week").alias("n_baseline"),
        "n_week",
        sum_columns(map(psi_term, bins)).alias("psi"),
    ).filter(F.col("week_start").isNotNull())
