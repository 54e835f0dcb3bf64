"""Operational alarm metrics: precision over alarms and recall over failures.

The functions expect scored samples with a known ``label``, and failures that are unique by
device and time. Failures that no sample could have predicted are excluded from recall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    elapsed,
    to_micros,
    add_duration,
)
from faultcast.functions.numbers import zero_if_null
from faultcast.operators.alarms import suppress_alarms
from faultcast.operators.ordered import (
    MergeableAggregate,
    add_asof_aggregates,
    flag_event_within,
)
from faultcast.operators.relational import explode_variants, union_all
from faultcast.operators.samples import NEXT_WEEK_RANGE, LabelRange
from faultcast.sources.workspace import materialize


def _earliest_warning(label_range: LabelRange) -> Column:
    """Return the earliest timestamp whose label range contains the failure at ``ts``."""
    return add_duration("ts", MICROSECOND - label_range.reach)


def _warning_times(
    positives: DataFrame, failures: DataFrame, label_range: LabelRange
) -> DataFrame:
    """Return each predictable failure with the ``warning_hours`` given by its earliest ``alarm``."""
    first_matches = add_asof_aggregates(
        failures.select(
            "device_id", "ts", _earliest_warning(label_range).alias("since")
        ),
        positives,
        ["device_id"],
        onward={
            "first_sample": MergeableAggregate(F.min, "t"),
            "first_alarm": MergeableAggregate(
                F.min, F.when(F.col("alarm"), F.col("t"))
            ),
        },
        at="since",
        time="t",
    )
    latest_warning = add_duration("ts", -label_range.lead)
    warning_hours = F.when(
        F.col("first_alarm") <= latest_warning, elapsed("first_alarm", "ts", HOUR)
    )
    predictable = first_matches.filter(F.col("first_sample") <= latest_warning)
    return predictable.select("device_id", "ts", warning_hours.alias("warning_hours"))


def alarm_metrics(
    samples: DataFrame,
    is_alarm: Column,
    failures: DataFrame,
    label_range: LabelRange = NEXT_WEEK_RANGE,
) -> DataFrame:
    """Return a single row with alarm precision, failure recall and mean warning time.

    Warning time is measured from the earliest alarm that predicted each detected failure.
    """
    is_positive = F.col("label") == 1
    flagged = samples.select("device_id", "t", "label", is_alarm.alias("alarm"))
    relevant_samples = materialize(flagged.filter(is_positive | F.col("alarm")))
    warning_times = _warning_times(
        relevant_samples.filter(is_positive), failures, label_range
    )
    totals = union_all([relevant_samples, warning_times]).agg(
        F.count_if("alarm").alias("n_alarms"),
        F.count_if(F.col("alarm") & is_positive).alias("n_true_alarms"),
        F.count("ts").alias("n_failures"),
        F.count("warning_hours").alias("n_caught"),
        F.avg("warning_hours").alias("mean_warning_hours"),
    )
    return totals.select(
        "n_alarms",
        "n_true_alarms",
        "n_failures",
        "n_caught",
        F.try_divide("n_true_alarms", "n_alarms").alias("precision"),
        F.try_divide("n_caught", "n_failures").alias("recall"),
        "mean_warning_hours",
    )


def warning_time_profile(
    samples: DataFrame,
    is_alarm: Column,
    failures: DataFrame,
    notice_hours: Sequence[int],
    label_range: LabelRange = NEXT_WEEK_RANGE,
) -> DataFrame:
    """Compute failure recall at each minimum warning time in ``notice_hours``."""
    positives = samples.filter(F.col("label") == 1).select(
        "device_id", "t", is_alarm.alias("alarm")
    )
    counts_by_notice = explode_variants(
        {
            "notice_hours": hours,
            "n_failures": F.count("*"),
            "n_warned": F.count_if(F.col("warning_hours") >= hours),
        }
        for hours in notice_hours
    )
    warning_times = _warning_times(materialize(positives), failures, label_range)
    return warning_times.agg(counts_by_notice).withColumn(
        "recall", F.try_divide("n_warned", "n_failures")
    )


def policy_sweep(
    samples: DataFrame,
    failures: DataFrame,
    thresholds: Sequence[float],
    cooldown_days: Sequence[int],
    label_range: LabelRange = NEXT_WEEK_RANGE,
) -> DataFrame:
    """Compute alarm counts, precision and recall for each combination of threshold and cooldown."""
    policy_keys = ["threshold", "cooldown_days"]
    policy_grid = explode_variants(
        {"threshold": float(threshold), "cooldown_days": days}
        for threshold in thresholds
        for days in cooldown_days
    )
    is_positive = F.col("label") == 1
    relevant_samples = materialize(
        samples.select("device_id", "t", "score", "label").filter(
            is_positive | (F.col("score") >= min(thresholds))
        )
    )
    candidates = relevant_samples.select("*", policy_grid).filter(
        F.col("score") >= F.col("threshold")
    )
    alarms = materialize(
        suppress_alarms(
            candidates.drop("score"),
            F.col("cooldown_days") * to_micros(DAY),
            keys=["device_id", *policy_keys],
        )
    )

    def flag_detected(
        failure_events: DataFrame, predictions: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        start = _earliest_warning(label_range)
        width = label_range.horizon
        return flag_event_within(
            failure_events,
            predictions.filter(is_positive),
            keys,
            start,
            width,
            "caught",
            time="t",
        )

    n_failures = (
        flag_detected(failures, relevant_samples, ["device_id"])
        .select(F.count_if("caught"))
        .scalar()
    )
    outcomes = flag_detected(
        failures.select("*", policy_grid), alarms, ["device_id", *policy_keys]
    )
    all_policies = samples.sparkSession.range(1).select(policy_grid)
    return (
        union_all([all_policies, alarms, outcomes])
        .groupBy(*policy_keys)
        .agg(
            F.count("label").alias("n_alarms"),
            zero_if_null(F.sum("label")).alias("n_true_alarms"),
            F.count_if("caught").alias("n_caught"),
        )
        .withColumn("precision", F.try_divide("n_true_alarms", "n_alarms"))
        .withColumn("recall", F.try_divide("n_caught", n_failures))
    )
