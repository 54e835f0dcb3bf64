"""Fleet reliability metrics: failure and error rates normalized by device observation time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    WEEK,
    bucket_index,
    bucket_start,
    elapsed,
    elapsed_micros,
    epoch_hours,
    ceil_bucket_index,
    to_micros,
    month_start,
    add_duration,
    utc_midnight,
    week_start,
)
from faultcast.functions.numbers import floor_div, zero_if_null
from faultcast.operators.ordered import MergeableAggregate, add_running_aggregates
from faultcast.operators.relational import (
    aggregate_after_join,
    explode_variants,
    union_all,
)

YEAR = 365 * DAY


def filter_observed_devices(devices: DataFrame) -> DataFrame:
    """Return the devices with a non-empty observation period."""
    return devices.filter(F.col("observed_from") < F.col("observed_to"))


def filter_to_observation_period(events: DataFrame, devices: DataFrame) -> DataFrame:
    """The events within their device's ``[observed_from, observed_to)``, with its columns."""
    in_period = (F.col("ts") >= F.col("observed_from")) & (
        F.col("ts") < F.col("observed_to")
    )
    return events.join(devices, "device_id").filter(in_period)


def split_spans_by_week(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each non-empty span into a row per ``week_start``, clipped to ``[since, until)``."""
    first_week, last_week = (
        F.unix_date(week_start(ts))
        for ts in (start_col, add_duration(end_col, -MICROSECOND))
    )
    week_start_ts = bucket_start("week_start", DAY)
    weekly_spans = spans.withColumn(
        "week_start", F.explode(F.sequence(first_week, last_week, F.lit(7)))
    )
    return weekly_spans.withColumns(
        {
            "since": F.greatest(start_col, week_start_ts),
            "until": F.least(end_col, add_duration(week_start_ts, WEEK)),
            "week_start": F.date_from_unix_date("week_start"),
        }
    )


def compute_lifetimes(
    devices: DataFrame, failures: DataFrame, *, from_start: bool = True
) -> DataFrame:
    """Compute each observed device's time to first failure, right-censored at ``observed_to``.

    Adds ``failed``, the fractional ``duration_days`` and the integer ``day``. A failure exactly at
    ``observed_from`` counts only if ``from_start`` is set.
    """
    observed_failures = filter_to_observation_period(failures, devices)
    if not from_start:
        observed_failures = observed_failures.filter(
            F.col("ts") > F.col("observed_from")
        )
    first_failures = aggregate_after_join(
        observed_failures, ["device_id"], F.min("ts").alias("failed_at")
    )
    duration = elapsed_micros("observed_from", F.coalesce("failed_at", "observed_to"))
    return (
        filter_observed_devices(devices)
        .join(first_failures, "device_id", "left")
        .select(
            *devices.columns,
            F.col("failed_at").isNotNull().alias("failed"),
            (duration / to_micros(DAY)).alias("duration_days"),
            floor_div(duration, to_micros(DAY)).cast("int").alias("day"),
        )
    )


def compute_failure_rates(
    devices: DataFrame, failures: DataFrame, dims: Sequence[str]
) -> DataFrame:
    """Compute failures per observed device-year, rolled up over ``dims``.

    ``grouping_id`` distinguishes a subtotal from a group with a null dimension value. The grand
    total row is always returned, with a null rate if there are no devices.
    """
    observed_failures = filter_to_observation_period(failures, devices)
    failure_counts = aggregate_after_join(
        observed_failures, ["device_id"], F.count("*").alias("n")
    )
    # A rollup of empty input returns no rows, so add an uncounted row to guarantee a grand total.
    placeholder_row = devices.sparkSession.range(0, 1, numPartitions=1).select()
    observed_years = elapsed("observed_from", "observed_to", YEAR)
    is_total = F.col("grouping_id") == 2 ** len(dims) - 1
    return (
        union_all(
            [
                filter_observed_devices(devices).join(
                    failure_counts, "device_id", "left"
                ),
                placeholder_row,
            ]
        )
        .rollup(*dims)
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.count("device_id").alias("n_devices"),
            F.count("n").alias("n_failed_devices"),
            zero_if_null(F.sum("n")).alias("n_failures"),
            zero_if_null(F.sum(observed_years)).alias("device_years"),
        )
        .filter(is_total | (F.col("n_devices") > 0))
        .select(
            "grouping_id",
            *dims,
            "n_devices",
            "n_failed_devices",
            "n_failures",
            "device_years",
        )
        .withColumn("failures_per_year", F.try_divide("n_failures", "device_years"))
    )


def _build_risk_table(lifetimes: DataFrame, group_col: str) -> DataFrame:
    daily_counts = lifetimes.groupBy(group_col, "day").agg(
        F.count_if("failed").alias("n_failed"),
        F.count_if(~F.col("failed")).alias("n_censored"),
    )
    reverse_day_window = Window.partitionBy(group_col).orderBy(F.desc("day"))
    at_risk = F.sum(F.col("n_failed") + F.col("n_censored")).over(reverse_day_window)
    return daily_counts.select(
        group_col, "day", at_risk.alias("n_at_risk"), "n_failed", "n_censored"
    )


def estimate_survival_curve(lifetimes: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's Kaplan-Meier survival curve from :func:`compute_lifetimes` output.

    A censored device still counts as at risk on the day it is censored.
    """
    conditional_survival = 1 - F.col("n_failed") / F.col("n_at_risk")
    survival = F.product(conditional_survival).over(
        Window.partitionBy(group_col).orderBy("day")
    )
    return _build_risk_table(lifetimes, group_col).withColumn("survival", survival)


def run_log_rank_test(lifetimes: DataFrame, group_col: str) -> DataFrame:
    """Run a one-vs-rest log-rank test for each group in :func:`compute_lifetimes` output."""
    # Fill in the missing days of each group's risk table so that all groups align by day.
    previous_day = F.lag("day", 1, -1).over(
        Window.partitionBy(group_col).orderBy("day")
    )
    daily_risk = (
        _build_risk_table(lifetimes, group_col)
        .withColumn("since", previous_day + 1)
        .withColumn("today", F.explode(F.sequence("since", "day")))
        .withColumn(
            "failing",
            F.when(F.col("today") == F.col("day"), F.col("n_failed")).otherwise(0),
        )
    )
    day_window = Window.partitionBy("today")
    d = F.col("fleet_failing")
    n = F.col("fleet_at_risk")
    at_risk_share = F.col("n_at_risk") / n
    variance = (
        d
        * at_risk_share
        * (1 - at_risk_share)
        * zero_if_null(F.try_divide(n - d, n - 1))
    )
    excess_failures = F.col("n_failed") - F.col("expected")
    return (
        daily_risk.withColumn("fleet_failing", F.sum("failing").over(day_window))
        .withColumn("fleet_at_risk", F.sum("n_at_risk").over(day_window))
        .groupBy(group_col)
        .agg(
            F.max("n_at_risk").alias("n_devices"),
            F.sum("failing").alias("n_failed"),
            F.sum(d * at_risk_share).alias("expected"),
            F.sum(variance).alias("variance"),
        )
        .withColumn(
            "chi_square", F.try_divide(excess_failures * excess_failures, "variance")
        )
    )


def compute_repeat_failure_rates(
    devices: DataFrame, failures: DataFrame, repeat_window: timedelta, group_col: str
) -> DataFrame:
    """Compute the repeat failure rate within ``repeat_window`` and the mean time between failures.

    The rate includes only failures after which the device was observed for the full window.
    """
    with_next_failure = add_running_aggregates(
        filter_to_observation_period(failures, devices).select(
            "device_id", "ts", group_col, "observed_to"
        ),
        ["device_id"],
        ["ts"],
        epoch_hours("ts"),
        after={"next_ts": MergeableAggregate(F.min, "ts")},
    )
    is_fully_observed = add_duration("ts", repeat_window) <= F.col("observed_to")
    has_repeat = is_fully_observed & (
        F.col("next_ts") < add_duration("ts", repeat_window)
    )
    return with_next_failure.groupBy(group_col).agg(
        F.count("*").alias("n_failures"),
        F.count_if(is_fully_observed).alias("n_watched"),
        F.count_if(has_repeat).alias("n_repeated"),
        F.try_divide(F.count_if(has_repeat), F.count_if(is_fully_observed)).alias(
            "repeat_rate"
        ),
        F.avg(elapsed("ts", "next_ts", HOUR)).alias("mean_gap_hours"),
    )


def compute_monthly_error_rates(
    devices: DataFrame, errors: DataFrame, group_col: str
) -> DataFrame:
    """Compute errors per device-day and median errors per affected device, by group and month."""
    first_month = month_start("observed_from")
    last_month_offset = F.months_between(month_start("observed_to"), first_month).cast(
        "int"
    )
    exposure = (
        filter_observed_devices(devices)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_month_offset)))
        .withColumn("month_start", F.add_months(first_month, "offset"))
        .withColumn("days", _observed_days_in_month())
        .filter(F.col("days") > 0)
    )
    device_month_keys = ["device_id", month_start("ts").alias("month_start")]
    error_counts = aggregate_after_join(
        filter_to_observation_period(errors, devices),
        device_month_keys,
        F.count("*").alias("n"),
    )
    # The exact median stores one counter per distinct count. Memory stays low because n errors
    # produce fewer than sqrt(2 n) distinct counts.
    return (
        exposure.join(error_counts, ["device_id", "month_start"], "left")
        .groupBy(group_col, "month_start")
        .agg(
            F.count("*").alias("n_devices"),
            F.sum("days").alias("device_days"),
            zero_if_null(F.sum("n")).alias("n_errors"),
            F.count("n").alias("n_affected"),
            (zero_if_null(F.sum("n")) / F.sum("days")).alias("errors_per_day"),
            F.median("n").alias("median_errors"),
        )
    )


def _observed_days_in_month() -> Column:
    start = F.greatest("observed_from", utc_midnight("month_start"))
    end = F.least("observed_to", utc_midnight(F.add_months("month_start", 1)))
    return elapsed(start, end, DAY)


def compute_weekly_incidence(
    devices: DataFrame, errors: DataFrame, dims: Sequence[str]
) -> DataFrame:
    """Compute error incidence per week and segment.

    ``days`` counts fully observed device-days, and ``rate`` is the fraction of them with errors.
    """
    full_day_periods = filter_observed_devices(
        devices.withColumns(
            {
                "observed_from": bucket_start(
                    ceil_bucket_index("observed_from", DAY), DAY
                ),
                "observed_to": bucket_start(bucket_index("observed_to", DAY), DAY),
            }
        )
    )
    weekly_spans = split_spans_by_week(full_day_periods, "observed_from", "observed_to")
    error_days = errors.select(
        "device_id", bucket_start(bucket_index("ts", DAY), DAY).alias("ts")
    )
    observed_error_days = filter_to_observation_period(
        error_days.distinct(), full_day_periods
    )
    metric_inputs = [
        weekly_spans.withColumn("days", elapsed("since", "until", DAY)),
        observed_error_days.withColumn("week_start", week_start("ts")),
    ]
    segments = union_all(metric_inputs).groupBy("week_start", *dims)
    return segments.agg(
        F.sum("days").alias("days"), (F.count("ts") / F.sum("days")).alias("rate")
    )


def decompose_incidence_change(incidence: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Decompose weekly changes in :func:`compute_weekly_incidence` into rate and mix effects.

    A segment missing from one of the two weeks gets zero weight there and the other week's rate.
    Each week's segment effects sum to the fleet-wide change (Kitagawa, 1955).
    """
    week_window = Window.partitionBy("week_start")
    metrics = F.struct("rate", "weight")
    week_variants = [
        {"week_start": F.col("week_start"), "now": metrics, "then": None},
        {"week_start": F.date_add("week_start", 7), "now": None, "then": metrics},
    ]
    rate = F.coalesce("now.rate", "then.rate")
    previous_rate = F.coalesce("then.rate", "now.rate")
    weight = zero_if_null("now.weight")
    previous_weight = zero_if_null("then.weight")
    return (
        incidence.withColumn("weight", F.col("days") / F.sum("days").over(week_window))
        .select(*dims, explode_variants(week_variants))
        .groupBy("week_start", *dims)
        .agg(F.max("now").alias("now"), F.max("then").alias("then"))
        .withColumn(
            "comparable",
            F.least(*(F.count(c).over(week_window) for c in ("now", "then"))) > 0,
        )
        .filter("comparable")
        .select(
            "week_start",
            *dims,
            rate.alias("rate"),
            previous_rate.alias("previous_rate"),
            ((rate - previous_rate) * (weight + previous_weight) / 2).alias(
                "rate_effect"
            ),
            ((weight - previous_weight) * (rate + previous_rate) / 2).alias(
                "mix_effect"
            ),
        )
    )
