"""Repair analytics: module history, outages, and the effectiveness of planned maintenance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    bucket_index,
    elapsed,
    epoch_hours,
    add_duration,
)
from faultcast.functions.numbers import sum_columns, zero_if_null
from faultcast.operators.features import add_error_counts
from faultcast.operators.ordered import (
    MergeableAggregate,
    add_asof_aggregates,
    add_running_aggregates,
)
from faultcast.operators.relational import (
    first_per_group,
    prepare_lookup_table,
    explode_variants,
    union_all,
)
from faultcast.operators.reliability import (
    split_spans_by_week,
    filter_observed_devices,
    filter_to_observation_period,
)
from faultcast.operators.trailing import (
    attach_features,
    event_count,
    compute_trailing_aggregates,
)
from faultcast.sources.schemas import MODULE_KEYS
from faultcast.sources.workspace import materialize

MODULE_HISTORY_SCHEMA = (
    "device_id bigint, dimm int, generation int, valid_from timestamp, valid_to timestamp, "
    "n_errors bigint, first_error_ts timestamp, last_error_ts timestamp, batch string"
)

_SLOT_KEYS = list(MODULE_KEYS)


def latest_periods(history: DataFrame) -> DataFrame:
    """Return the latest version of each validity period.

    Generations are only ever added to a slot, so the result contains no stale periods.
    """
    return first_per_group(history, [*_SLOT_KEYS, "generation"], [F.desc("batch")])


def update_module_history(
    stored_periods: DataFrame, new_events: DataFrame, prior_events: DataFrame
) -> DataFrame:
    """Compute one validity period per installed module for the slots affected by a batch.

    ``new_events`` and ``prior_events`` contain the slot keys, ``ts`` and ``is_swap``.
    ``stored_periods`` holds those slots' periods as derived from the prior events. A slot with a
    new swap is fully recomputed, since the swap may split any period. Other slots are updated
    incrementally by adding their new errors to the stored counts.
    """
    is_swap = F.col("is_swap")
    new_swaps = new_events.filter(is_swap).select(
        *_SLOT_KEYS, F.col("ts").alias("valid_from")
    )
    swaps = new_swaps.union(
        stored_periods.select(*new_swaps.columns).dropna()
    ).distinct()
    slots_to_recompute = prepare_lookup_table(new_swaps.select(*_SLOT_KEYS))
    errors = union_all(
        [new_events, prior_events.join(slots_to_recompute, _SLOT_KEYS, "left_semi")]
    ).filter(~is_swap)
    retained_periods = stored_periods.join(
        slots_to_recompute, _SLOT_KEYS, "left_anti"
    ).filter(F.col("n_errors") > 0)
    error_counts = _count_errors_between_swaps(errors, swaps)

    # A row with null timestamps sorts first and represents the slot's original module.
    original_modules = new_swaps.select(*_SLOT_KEYS)
    time_window = Window.partitionBy(*_SLOT_KEYS).orderBy(
        F.coalesce("valid_from", "first_error_ts")
    )
    generation_window = Window.partitionBy(*_SLOT_KEYS).orderBy("generation")
    return (
        union_all(
            [
                original_modules,
                swaps,
                error_counts,
                retained_periods.select(*error_counts.columns),
            ]
        )
        .withColumn(
            "generation", (F.count("valid_from").over(time_window) + 1).cast("int")
        )
        .groupBy(*_SLOT_KEYS, "generation")
        .agg(
            F.min("valid_from").alias("valid_from"),
            zero_if_null(F.sum("n_errors")).alias("n_errors"),
            F.min("first_error_ts").alias("first_error_ts"),
            F.max("last_error_ts").alias("last_error_ts"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(generation_window))
    )


def _count_errors_between_swaps(errors: DataFrame, swaps: DataFrame) -> DataFrame:
    """Count errors per slot and day, splitting days at swaps, to pre-aggregate error storms."""
    daily_swaps = swaps.groupBy(
        *_SLOT_KEYS, bucket_index("valid_from", DAY).alias("day")
    ).agg(F.collect_list("valid_from").alias("swaps"))
    interval_index = F.array_size(
        F.filter("swaps", lambda swap_ts: swap_ts <= F.col("ts"))
    ).alias("part")
    return (
        errors.withColumn("day", bucket_index("ts", DAY))
        .join(daily_swaps, [*_SLOT_KEYS, "day"], "left")
        .groupBy(*_SLOT_KEYS, F.struct("day", interval_index).alias("stretch"))
        .agg(
            F.count("*").alias("n_errors"),
            F.min("ts").alias("first_error_ts"),
            F.max("ts").alias("last_error_ts"),
        )
        .drop("stretch")
    )


def find_outages(
    devices: DataFrame, failures: DataFrame, recoveries: DataFrame, group_col: str
) -> DataFrame:
    """Find ``[start, end)`` intervals from a failure to the next recovery or end of observation.

    A device's downtime intervals overlap if and only if the same recovery ends them, so intervals
    with the same end are merged into one outage.
    """
    observed_failures = filter_to_observation_period(failures, devices).select(
        "device_id",
        group_col,
        "ts",
        "observed_to",
        add_duration("ts", MICROSECOND).alias("t"),
    )
    with_next_recovery = add_asof_aggregates(
        observed_failures.distinct(),
        recoveries,
        ["device_id"],
        onward={"next": MergeableAggregate(F.min, "ts")},
    )
    outage_end = F.least("next", "observed_to").alias("end")
    return with_next_recovery.groupBy("device_id", group_col, outage_end).agg(
        F.min("ts").alias("start")
    )


def compute_weekly_availability(
    devices: DataFrame, outages: DataFrame, group_col: str
) -> DataFrame:
    """Compute availability and peak concurrent outages per group and week.

    Availability is the fraction of observed time outside the intervals from :func:`find_outages`.
    """
    group_keys = [group_col, "week_start"]
    span_hours = elapsed("since", "until", HOUR)
    weekly_exposure = split_spans_by_week(
        filter_observed_devices(devices), "observed_from", "observed_to"
    )
    weekly_outages = materialize(split_spans_by_week(outages, "start", "end"))

    boundaries = [{"at": F.col("since"), "step": 1}, {"at": F.col("until"), "step": -1}]
    deltas = weekly_outages.select(*group_keys, explode_variants(boundaries))
    net_deltas = deltas.groupBy(*group_keys, "at").agg(F.sum("step").alias("step"))
    concurrent_outages = add_running_aggregates(
        net_deltas,
        group_keys,
        ["at"],
        epoch_hours("at"),
        before={"level": MergeableAggregate(F.sum, "step")},
    )

    outage_hours = F.when(
        F.col("start") == F.col("since"), elapsed("start", "end", HOUR)
    )
    metric_inputs = [
        weekly_exposure.select(*group_keys, span_hours.alias("watched")),
        weekly_outages.select(
            *group_keys, span_hours.alias("down"), outage_hours.alias("length")
        ),
        concurrent_outages.select(*group_keys, "level"),
    ]
    down_hours = zero_if_null(F.sum("down"))
    return (
        union_all(metric_inputs)
        .groupBy(*group_keys)
        .agg(
            F.sum("watched").alias("device_hours"),
            down_hours.alias("down_hours"),
            (1 - down_hours / F.sum("watched")).alias("availability"),
            F.count("length").alias("n_outages"),
            F.avg("length").alias("mean_outage_hours"),
            zero_if_null(F.max("level")).alias("peak_down"),
        )
    )


def estimate_matched_repair_effect(
    samples: DataFrame,
    planned_repairs: DataFrame,
    errors: DataFrame,
    bin_edges: Sequence[int],
    group_col: str,
) -> DataFrame:
    """Compare failures after planned repairs with those of matched, untreated controls.

    A labelled sample is treated if it had a repair in the preceding day. Its controls are the
    untreated samples with the same time, group and error count bin, counting errors over the three
    days before that day. Both are aggregated per stratum, which avoids a pairwise join.
    """
    repair_counts = compute_trailing_aggregates(
        planned_repairs, {"repairs": event_count(DAY)}
    )
    features = add_error_counts(
        attach_features(samples, repair_counts), errors, [DAY, 4 * DAY]
    )
    prior_error_count = F.col("errors_4d") - F.col("errors_1d")
    error_bin = sum_columns(
        (prior_error_count >= edge).cast("int") for edge in bin_edges
    )
    is_treated = F.col("repairs").isNotNull()
    strata = features.groupBy(group_col, "t", error_bin).agg(
        F.count_if(is_treated).alias("treated"),
        F.count_if(is_treated & (F.col("label") == 1)).alias("failed"),
        F.avg(F.when(~is_treated, F.col("label"))).alias("control_rate"),
    )
    has_controls = F.col("control_rate").isNotNull()
    return (
        strata.filter(F.col("treated") > 0)
        .groupBy(group_col)
        .agg(
            F.sum("treated").alias("n_treated"),
            zero_if_null(F.sum(F.when(has_controls, F.col("treated")))).alias(
                "n_matched"
            ),
            zero_if_null(F.sum(F.when(has_controls, F.col("failed")))).alias(
                "n_failed"
            ),
            zero_if_null(F.sum(F.col("treated") * F.col("control_rate"))).alias(
                "expected_failed"
            ),
        )
        .withColumn("risk_ratio", F.try_divide("n_failed", "expected_failed"))
    )
