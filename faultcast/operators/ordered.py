"""Skew-resistant ordered aggregates that avoid sorting a whole group in one task.

A standard window sends all rows for a key to one task, which adaptive query execution cannot split.
These operators range-partition each group into blocks, such as time intervals, using narrower
blocks where rows are dense. Blocks are sorted independently, and each receives one carry row that
holds the partial aggregates of the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultcast.functions.clock import bucket_index, epoch_hours, add_duration
from faultcast.functions.numbers import ColumnOrName, as_column, floor_div, signed_log
from faultcast.operators.relational import (
    MAX_BROADCAST_ROWS,
    join_null_safe,
    explode_variants,
    union_all,
)
from faultcast.sources.workspace import materialize

ROWS_PER_BLOCK = 100_000

_SAMPLES_PER_BLOCK = 100


class MergeableAggregate(NamedTuple):
    """An aggregate that can merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName


MergeableAggregates = Mapping[str, MergeableAggregate]


def add_block_ids(
    df: DataFrame, keys: Sequence[str], position: Column, block_col: str
) -> DataFrame:
    """Add a block ID, ``block_col``, that is non-decreasing in ``position`` within each group.

    A block covers one integer unit of ``position``, such as an hour. Units with more than
    ``ROWS_PER_BLOCK`` rows are split at sampled quantiles, so even a burst lasting a few seconds is
    divided evenly. Rows with equal positions share a block. The input and the split points are
    checkpointed, so block IDs are stable across evaluations of the result.
    """
    stride = max(1, ROWS_PER_BLOCK // _SAMPLES_PER_BLOCK)
    unit_keys = [*keys, "_unit"]
    with_position = materialize(df).withColumns(
        {"_position": position, "_unit": F.floor(position)}
    )
    rank = F.row_number().over(Window.partitionBy(*unit_keys).orderBy("_position"))
    split_points = (
        _sample_one_per_chunk(with_position, stride)
        .select(*unit_keys, "_position", rank.alias("_rank"))
        .filter(F.col("_rank") % (ROWS_PER_BLOCK // stride) == 0)
        .groupBy(*unit_keys)
        .agg(F.sort_array(F.collect_set("_position")).alias("_cuts"))
    )
    if split_points.isEmpty():
        return with_position.select(
            *df.columns, F.col("_unit").cast("double").alias(block_col)
        )

    split_points = materialize(split_points)
    total_splits, max_splits = split_points.agg(
        F.sum(F.size("_cuts")), F.max(F.size("_cuts"))
    ).first()
    split_points = (
        F.broadcast(split_points)
        if total_splits <= MAX_BROADCAST_ROWS
        else split_points
    )
    # Binary search for the number of split points at or below each row's position.
    split_index = F.col("_passed")
    indexed = join_null_safe(with_position, split_points, unit_keys, "left").withColumn(
        "_passed", F.lit(0)
    )
    for step in (2**power for power in reversed(range(max_splits.bit_length()))):
        can_advance = F.get("_cuts", split_index + (step - 1)) <= F.col("_position")
        indexed = indexed.withColumn(
            "_passed", F.when(can_advance, split_index + step).otherwise(split_index)
        )
    block_start = F.coalesce(F.get("_cuts", split_index - 1), "_unit")
    return indexed.select(*df.columns, block_start.alias(block_col))


def _sample_one_per_chunk(df: DataFrame, length: int) -> DataFrame:
    """Sample one row, chosen by hash, from each chunk of ``length`` consecutively stored rows.

    Unlike Bernoulli sampling, this closely tracks time-ordered input regardless of partitioning.
    """
    row_id = F.col("_number")
    offset = row_id % length
    is_sampled = offset == F.pmod(F.xxhash64(row_id - offset), F.lit(length))
    return (
        df.withColumn("_number", F.monotonically_increasing_id())
        .filter(is_sampled)
        .drop("_number")
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position: Column,
    *,
    before: MergeableAggregates | None = None,
    after: MergeableAggregates | None = None,
    overall: MergeableAggregates | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows, following rows and all rows of each row's group.

    ``before`` and ``after`` exclude the current row and are null when the frame is empty. The
    ``order_by`` columns must be non-null, and ``position``, which :func:`add_block_ids` splits on,
    must be non-decreasing in that order. Each task sorts either one block or one summary row per
    block of a group. ``only`` filters the output, and blocks with no matching rows are not sorted.
    """
    before, after, overall = before or {}, after or {}, overall or {}
    aggregates = {**before, **after, **overall}
    input_cols = {name: f"_input_{name}" for name in aggregates}
    block_keys = ["_block", *keys]

    def aggregate_over(
        window: WindowSpec, names: MergeableAggregates
    ) -> dict[str, Column]:
        return {
            name: aggregates[name].combine(input_cols[name]).over(window)
            for name in names
        }

    with_blocks = add_block_ids(df, keys, position, "_block").withColumns(
        {
            "_wanted": F.lit(True) if only is None else only,
            **{
                input_cols[name]: as_column(agg.value)
                for name, agg in aggregates.items()
            },
        }
    )
    block_totals = with_blocks.groupBy(*block_keys).agg(
        (
            F.lit(True).alias("_needed")
            if only is None
            else F.bool_or("_wanted").alias("_needed")
        ),
        *(
            agg.combine(input_cols[name]).alias(input_cols[name])
            for name, agg in aggregates.items()
        ),
    )
    cross_block_aggs = {
        **aggregate_over(_preceding_rows_window(keys, [F.asc("_block")]), before),
        **aggregate_over(_preceding_rows_window(keys, [F.desc("_block")]), after),
        **aggregate_over(Window.partitionBy(*keys), overall),
    }
    carry_rows = block_totals.select(
        *block_keys,
        "_needed",
        *(value.alias(input_cols[name]) for name, value in cross_block_aggs.items()),
    ).filter("_needed")
    if only is not None:
        required_blocks = with_blocks.filter("_wanted").select(*block_keys).distinct()
        with_blocks = join_null_safe(
            with_blocks, required_blocks, block_keys, "left_semi"
        )

    # Carry rows have null sort keys, so they sort first in both directions.
    forward = _preceding_rows_window(
        block_keys, [F.asc_nulls_first(column) for column in order_by]
    )
    backward = _preceding_rows_window(
        block_keys, [F.desc_nulls_first(column) for column in order_by]
    )
    return (
        union_all(
            [with_blocks.drop(*(input_cols[name] for name in overall)), carry_rows]
        )
        .withColumns(
            {
                **aggregate_over(forward, {**before, **overall}),
                **aggregate_over(backward, after),
            }
        )
        .filter("_wanted")
        .select(
            *(column for column in df.columns if column not in aggregates), *aggregates
        )
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def add_asof_aggregates(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    before: MergeableAggregates | None = None,
    onward: MergeableAggregates | None = None,
    at: str = "t",
    time: str = "ts",
) -> DataFrame:
    """Add per-key aggregates of events strictly before, and at or after, each probe's timestamp.

    This generalises an as-of join: a maximum in ``before`` finds the latest event, a minimum in
    ``onward`` finds the next one, and the difference of two sums counts any range. Probes and
    events are unioned and sorted rather than joined, so the cost is linear in both. Events with
    the same key and timestamp are pre-aggregated into one row.
    """
    before, onward = before or {}, onward or {}
    aggregates = {**before, **onward}
    timeline = union_all(
        [
            probes.withColumns({"_at": F.col(at), "_is_event": F.lit(False)}),
            events.groupBy(*keys, F.col(time).alias("_at")).agg(
                F.lit(True).alias("_is_event"),
                *(
                    agg.combine(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ),
            ),
        ]
    )
    with_aggregates = add_running_aggregates(
        timeline,
        keys,
        ["_at", "_is_event"],
        epoch_hours("_at"),
        before={
            name: MergeableAggregate(agg.combine, name) for name, agg in before.items()
        },
        after={
            name: MergeableAggregate(agg.combine, name) for name, agg in onward.items()
        },
        only=~F.col("_is_event"),
    )
    return with_aggregates.drop("_at", "_is_event")


def flag_event_within(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    duration: timedelta,
    flag_col: str,
    *,
    time: str = "ts",
) -> DataFrame:
    """Add ``flag_col``, true if the row's key has an event in ``[start, start + duration)``.

    Events are bucketed by ``duration``, so each range spans at most two adjacent buckets. Only the
    last event of the first bucket and the first event of the second need checking, so each row
    joins to at most one summary row regardless of how many events its key has.
    """
    buckets = events.groupBy(*keys, bucket_index(time, duration).alias("index")).agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    variants = [
        {"_bucket": F.col("index"), "_last": F.col("last"), "_next": None},
        {"_bucket": F.col("index") - 1, "_last": None, "_next": F.col("first")},
    ]
    boundary_events = (
        buckets.select(*keys, explode_variants(variants))
        .groupBy(*keys, "_bucket")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    )
    has_event = (F.col("_last") >= start) | (
        F.col("_next") < add_duration(start, duration)
    )
    return (
        df.withColumn("_bucket", bucket_index(start, duration))
        .join(boundary_events, [*keys, "_bucket"], "left")
        .select(*df.columns, F.coalesce(has_event, F.lit(False)).alias(flag_col))
    )


def compute_exact_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    weight: str | None = None,
    resolution: int = 256,
) -> DataFrame:
    """Compute ``n``, ``min``, ``mean``, ``max``, exact ``median`` and ``lower_median`` per group.

    For an even count, ``median`` is the mean of the two middle values and ``lower_median`` is the
    lower one. Values must be finite and non-null; ``weight`` names a frequency weight column. A
    log-scale histogram locates the median bins, and only their distinct values are sorted.
    """
    value_col = F.col("_value")
    n = F.col("_n")
    total = F.col("_total")
    by_value = df.groupBy(*keys, F.col(value).alias("_value"))
    value_counts = materialize(by_value.agg(F.sum(weight or F.lit(1)).alias("_n")))
    value_counts = value_counts.withColumn(
        "_band", F.floor(signed_log(value_col) * resolution)
    )

    group_window = Window.partitionBy(*keys)
    observed_value = F.when(n > 0, value_col)
    lower_rank = floor_div(total + 1, 2)
    upper_rank = floor_div(total, 2) + 1
    median_bins = (
        value_counts.groupBy(*keys, "_band")
        .agg(
            F.sum(n).alias("_n"),
            F.min(observed_value).alias("min"),
            F.sum(value_col.cast("double") * n).alias("sum"),
            F.max(observed_value).alias("max"),
        )
        .select(
            *keys,
            "_band",
            (F.sum(n).over(group_window.orderBy("_band")) - n).alias("_below"),
            F.sum(n).over(group_window).alias("_total"),
            F.min("min").over(group_window).alias("min"),
            F.try_divide(
                F.sum("sum").over(group_window), F.sum(n).over(group_window)
            ).alias("mean"),
            F.max("max").over(group_window).alias("max"),
            n,
        )
        .filter((F.col("_below") < upper_rank) & (F.col("_below") + n >= lower_rank))
        .drop("_n")
    )

    bin_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    lower_median = F.min(F.when(F.col("_reached") >= lower_rank, observed_value))
    upper_median = F.min(F.when(F.col("_reached") >= upper_rank, observed_value))
    return (
        join_null_safe(value_counts, median_bins, [*keys, "_band"])
        .withColumn("_reached", F.col("_below") + F.sum(n).over(bin_window))
        .groupBy(*keys)
        .agg(
            F.max(total).alias("n"),
            *(F.max(name).alias(name) for name in ("min", "mean", "max")),
            (lower_median / 2 + upper_median / 2).alias("median"),
            lower_median.alias("lower_median"),
        )
    )
