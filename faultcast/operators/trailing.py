"""Aggregates over the trailing window ``[t - w, t)`` of every grid time.

Events are pre-aggregated to one row per key and grid step, so error storms are reduced map-side.
Results are sparse, with rows only for non-empty windows, and are keyed by device and time, which
mitigates skew by spreading high-volume devices over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, bucket_index, bucket_start, count_steps
from faultcast.functions.numbers import ColumnOrName
from faultcast.operators.relational import explode_variants, union_all

_WORD_BITS = 64
_STEPS_PER_PAGE = 8


class TrailingAggregate(NamedTuple):
    """A feature that applies ``combine`` (``F.sum``, ``F.min`` or ``F.max``) to a trailing window.

    If ``known_at`` is set, an event counts only at grid times after the timestamp in that column.
    """

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    window: timedelta
    known_at: str | None = None


def event_count(window: timedelta, known_at: str | None = None) -> TrailingAggregate:
    """Return an aggregate that counts events in a trailing window."""
    return TrailingAggregate(F.sum, F.lit(1), window, known_at)


def compute_trailing_aggregates(
    events: DataFrame,
    features: Mapping[str, TrailingAggregate],
    *,
    step: timedelta = DAY,
    keys: Sequence[str] = ("device_id",),
    time: str = "ts",
) -> DataFrame:
    """Compute one column per feature for each key and grid time ``t`` with a non-empty window.

    Windows must be multiples of ``step``. A feature is null if it has no events to aggregate.
    """
    window_steps = {
        name: count_steps(feature.window, step) for name, feature in features.items()
    }
    time_cols = dict.fromkeys(
        [time, *(f.known_at for f in features.values() if f.known_at)]
    )
    buckets = events.groupBy(
        *keys,
        *(bucket_index(time_col, step).alias(f"_{time_col}") for time_col in time_cols),
    ).agg(
        *(
            feature.combine(feature.value).alias(name)
            for name, feature in features.items()
        )
    )

    lag = F.col("_lag")
    grid_index = F.col(f"_{time}") + lag

    def merge_partial_aggregates(name: str, feature: TrailingAggregate) -> Column:
        is_included = lag <= window_steps[name]
        if feature.known_at:
            is_included &= F.col(f"_{feature.known_at}") < grid_index
        return feature.combine(F.when(is_included, F.col(name))).alias(name)

    return (
        buckets.withColumn(
            "_lag", F.explode(F.sequence(F.lit(1), F.lit(max(window_steps.values()))))
        )
        .groupBy(*keys, bucket_start(grid_index, step).alias("t"))
        .agg(
            *(
                merge_partial_aggregates(name, feature)
                for name, feature in features.items()
            )
        )
    )


def count_trailing_distinct(
    events: DataFrame,
    features: Mapping[str, Sequence[str]],
    window: timedelta,
    *,
    step: timedelta = DAY,
    key: str = "device_id",
    time: str = "ts",
) -> DataFrame:
    """Compute the exact trailing distinct count of each column group per key and grid time ``t``.

    Exploding each event to every grid time whose window contains it would multiply the shuffle
    size by the window length. Instead, those times are encoded as 64-bit masks. Masks are OR-ed per
    distinct value, identical masks are counted, and only then are the bits unpacked. Duplicate
    events do not affect the result.
    """
    first_index = bucket_index(time, step) + 1
    last_index = first_index + (count_steps(window, step) - 1)
    bitmask = _bit_range_mask(first_index - F.col("_word"), last_index - F.col("_word"))
    exploded = events.withColumn(
        "_word", _explode_page_starts(first_index, last_index, _WORD_BITS)
    )
    with_masks = exploded.withColumn("_bits", bitmask)

    columns = list(
        dict.fromkeys(column for group in features.values() for column in group)
    )
    grouping_ids = {
        name: _grouping_id(columns, group) for name, group in features.items()
    }
    value_masks = with_masks.groupingSets(
        [[key, "_word", *group] for group in features.values()], key, "_word", *columns
    ).agg(F.bit_or("_bits").alias("_bits"), F.grouping_id().alias("_level"))
    mask_counts = value_masks.groupBy(key, "_word", "_bits").agg(
        *(
            F.count_if(F.col("_level") == gid).alias(name)
            for name, gid in grouping_ids.items()
        )
    )
    return (
        mask_counts.withColumn(
            "_bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        )
        .filter(F.getbit("_bits", "_bit") == 1)
        .groupBy(key, bucket_start(F.col("_word") + F.col("_bit"), step).alias("t"))
        .agg(*(F.sum(name).alias(name) for name in features))
    )


def compute_trailing_value_stats(
    events: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    window: timedelta,
    *,
    step: timedelta = DAY,
    time: str = "ts",
    known_at: str | None = None,
) -> DataFrame:
    """Compute ``n_events``, distinct ``n_values`` and ``most_per_value`` per key and grid time.

    If ``known_at`` is set, an event counts only at grid times after the timestamp in that column.
    Each intermediate row holds a value's counts for a page of consecutive grid times, which
    reduces the shuffle size.
    """
    last_index = bucket_index(time, step) + count_steps(window, step)
    first_index = (
        bucket_index(F.greatest(time, known_at) if known_at else time, step) + 1
    )
    grid_indices = {
        f"_at_{offset}": F.col("_page") + offset for offset in range(_STEPS_PER_PAGE)
    }
    pages = (
        events.withColumns({"_first": first_index, "_last": last_index})
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_page",
            _explode_page_starts(F.col("_first"), F.col("_last"), _STEPS_PER_PAGE),
        )
        .groupBy(*keys, *value_cols, "_page")
        .agg(
            *(
                F.count_if(index.between(F.col("_first"), F.col("_last"))).alias(name)
                for name, index in grid_indices.items()
            )
        )
    )
    stats = explode_variants(
        {
            "t": bucket_start(index, step),
            "n_events": F.sum(name),
            "n_values": F.count_if(F.col(name) > 0),
            "most_per_value": F.max(name),
        }
        for name, index in grid_indices.items()
    )
    return (
        pages.groupBy(*keys, "_page")
        .agg(stats)
        .filter(F.col("n_events") > 0)
        .drop("_page")
    )


def _explode_page_starts(first: Column, last: Column, page_size: int) -> Column:
    """Generate a row with the start index of each aligned page that overlaps ``[first, last]``."""
    return F.explode(
        F.sequence(first - F.pmod(first, page_size), last, F.lit(page_size))
    )


def _bit_range_mask(low: Column, high: Column) -> Column:
    all_ones = F.lit(-1).cast("bigint")
    left_shift = F.greatest(low, F.lit(0)).cast("int")
    right_shift = F.greatest(_WORD_BITS - 1 - high, F.lit(0)).cast("int")
    lower_bound_mask = F.call_function("shiftleft", all_ones, left_shift)
    return lower_bound_mask.bitwiseAND(
        F.call_function("shiftrightunsigned", all_ones, right_shift)
    )


def _grouping_id(columns: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(columns))
        if name not in grouping_set
    )


def attach_features(
    samples: DataFrame,
    features: DataFrame,
    *,
    counts: Sequence[str] = (),
    key: str = "device_id",
) -> DataFrame:
    """Left-join sparse features to samples, filling nulls with 0 only in the ``counts`` columns.

    The hint forces a sort-merge join. Spark estimates the grid to be as small as its source
    inventory, and would otherwise broadcast it once a filter on a feature makes this an inner join.
    """
    return samples.join(features.hint("merge"), [key, "t"], "left").fillna(
        0, list(counts)
    )


def forward_fill(
    samples: DataFrame, updates: DataFrame, column: str, *, key: str = "device_id"
) -> DataFrame:
    """Forward-fill ``column`` onto each sample from its key's latest update at or before ``t``.

    The lookback is unbounded. Both inputs have at most one row per key and grid time, so the number
    of grid times bounds the size of each window partition.
    """
    timeline = union_all(
        [
            samples.withColumn("_is_sample", F.lit(True)),
            updates.select(key, "t", column),
        ]
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("t", F.asc_nulls_first("_is_sample"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_value = F.last(column, ignorenulls=True).over(running_window)
    return (
        timeline.withColumn(column, latest_value)
        .filter("_is_sample")
        .drop("_is_sample")
    )
