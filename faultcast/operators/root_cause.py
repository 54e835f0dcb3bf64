"""Root cause analysis: rank each failure's likely causes by how anomalous its signals were."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, HOUR, bucket_index, elapsed, add_duration
from faultcast.functions.numbers import zero_if_null
from faultcast.operators.relational import prepare_lookup_table, union_all
from faultcast.operators.reliability import filter_observed_devices
from faultcast.sources.workspace import materialize

# Maps each event kind to a subsystem. Temperature readings count only within HIGH_TEMP_RANGE.
CAUSE_BY_KIND = {
    "error": "memory",
    "temp": "cooling",
    "fan": "cooling",
    "throttle": "cooling",
    "power": "power",
    "disk": "storage",
    "link": "network",
    "kernel": "software",
}
HIGH_TEMP_RANGE = (80.0, 150.0)

UNEXPLAINED = "unexplained"
# The score a cause needs to outrank "unexplained": a likelihood ratio of about 20.
_UNEXPLAINED_SCORE = 3.0


def extract_cause_signals(
    errors: DataFrame,
    feeds: Sequence[DataFrame],
    cause_by_kind: Mapping[str, str] = CAUSE_BY_KIND,
) -> DataFrame:
    """Return one signal per device, ``cause`` and ``hour``, timestamped by its earliest event.

    Deduplicating by hour prevents an error storm, or an event reported by two feeds, from
    outweighing other signals. Each feed must have ``kind`` and ``value`` columns.
    """
    kind = F.lower(F.trim("kind"))
    cause_map = F.map_from_arrays(
        F.lit(list(cause_by_kind)), F.lit(list(cause_by_kind.values()))
    )
    cause = F.try_element_at(cause_map, kind)
    is_signal = (kind != "temp") | F.col("value").between(*HIGH_TEMP_RANGE)
    feed_signals = [
        feed.filter(is_signal).select("device_id", "ts", cause.alias("cause"))
        for feed in feeds
    ]
    return (
        union_all(
            [
                errors.select("device_id", "ts", F.lit("memory").alias("cause")),
                *feed_signals,
            ]
        )
        .dropna()
        .groupBy("device_id", "cause", bucket_index("ts", HOUR).alias("hour"))
        .agg(F.min("ts").alias("seen_at"))
    )


def _poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio if ``observed`` exceeds ``expected``, else 0."""
    log_ratio = observed * F.log(F.try_divide(observed, expected)) - (
        observed - expected
    )
    return zero_if_null(F.when(observed > expected, log_ratio))


def rank_causes(
    failures: DataFrame,
    signals: DataFrame,
    devices: DataFrame,
    window: timedelta = 3 * DAY,
    baseline: timedelta = 14 * DAY,
) -> DataFrame:
    """Rank candidate causes for each distinct failure using :func:`extract_cause_signals` output.

    ``score`` is the sum of two log-likelihood ratios. The first compares the device's
    ``signal_hours`` in the ``window`` before the failure with ``expected_hours``, which is based on
    the mean of the fleet rate and the device's rate in the preceding ``baseline`` period. The
    second compares ``site_signals``, the site-wide count in the failure's hour and the previous
    hour, with the site's average. Every failure also gets the fallback cause "unexplained", whose
    fixed score acts as a threshold. ``confidence`` is the likelihood normalized per failure.
    """
    device_sites = devices.select("device_id", "site")
    signals = materialize(signals.join(device_sites, "device_id", "left"))
    failures = failures.select("failure_id", "device_id", "ts").join(
        device_sites, "device_id", "left"
    )
    observed_hours = elapsed("observed_from", "observed_to", HOUR)
    exposure = filter_observed_devices(devices).withColumn("hours", observed_hours)
    fleet_rate = F.col("count") / exposure.select(F.sum("hours")).scalar()
    fleet_rates = prepare_lookup_table(
        signals.groupBy("cause").count().withColumn("fleet_rate", fleet_rate)
    )

    unexplained_cols = {"cause": F.lit(UNEXPLAINED), "score": F.lit(_UNEXPLAINED_SCORE)}
    evidence = union_all(
        [
            _compute_device_evidence(failures, signals, fleet_rates, window, baseline),
            _compute_site_evidence(failures, signals, exposure),
            failures.withColumns(unexplained_cols),
        ]
    )
    failure_window = Window.partitionBy("failure_id")
    rank_window = failure_window.orderBy(F.desc("score"), "cause")
    return (
        evidence.groupBy("failure_id", "device_id", "ts", "cause")
        .agg(
            F.sum("score").alias("score"),
            zero_if_null(F.sum("signal_hours")).alias("signal_hours"),
            F.sum("expected_hours").alias("expected_hours"),
            zero_if_null(F.sum("site_signals")).alias("site_signals"),
        )
        .withColumn(
            "likelihood", F.exp(F.col("score") - F.max("score").over(failure_window))
        )
        .select(
            "failure_id",
            "device_id",
            "ts",
            F.row_number().over(rank_window).alias("cause_rank"),
            "cause",
            "score",
            (F.col("likelihood") / F.sum("likelihood").over(failure_window)).alias(
                "confidence"
            ),
            "signal_hours",
            "expected_hours",
            "site_signals",
        )
    )


def _compute_device_evidence(
    failures: DataFrame,
    signals: DataFrame,
    fleet_rates: DataFrame,
    window: timedelta,
    baseline: timedelta,
) -> DataFrame:
    # With day in the join key, a failure matches at most one row per cause and lookback hour.
    lookback_start = add_duration("ts", -window - baseline)
    lookback_days = F.sequence(
        bucket_index(lookback_start, DAY), bucket_index("ts", DAY)
    )
    signal_history = (
        failures.withColumn("day", F.explode(lookback_days))
        .join(
            signals.withColumn("day", bucket_index("seen_at", DAY)),
            ["device_id", "day"],
        )
        .filter((F.col("seen_at") >= lookback_start) & (F.col("seen_at") < F.col("ts")))
    )
    is_recent = F.col("seen_at") >= add_duration("ts", -window)
    expected_hours = (
        (F.col("own_rate") + zero_if_null("fleet_rate")) / 2 * (window / HOUR)
    )
    return (
        signal_history.groupBy("failure_id", "device_id", "ts", "cause")
        .agg(
            F.count_if(is_recent).alias("signal_hours"),
            (F.count_if(~is_recent) / (baseline / HOUR)).alias("own_rate"),
        )
        .filter(F.col("signal_hours") > 0)
        .join(fleet_rates, "cause")
        .withColumn("expected_hours", expected_hours)
        .withColumn(
            "score",
            _poisson_log_likelihood_ratio(
                F.col("signal_hours"), F.col("expected_hours")
            ),
        )
    )


def _compute_site_evidence(
    failures: DataFrame, signals: DataFrame, exposure: DataFrame
) -> DataFrame:
    site_exposure = exposure.groupBy("site").agg(F.avg("hours").alias("hours_watched"))
    baseline_rate = F.sum("count").over(Window.partitionBy("site", "cause")) / F.col(
        "hours_watched"
    )
    hourly_counts = signals.groupBy("site", "cause", "hour").count()
    hourly_stats = hourly_counts.join(site_exposure, "site").withColumn(
        "usual", baseline_rate
    )
    hour_buckets = [bucket_index("ts", HOUR) - offset for offset in (0, 1)]
    return (
        failures.withColumn("hour", F.explode(F.array(*hour_buckets)))
        .join(hourly_stats, ["site", "hour"])
        .groupBy("failure_id", "device_id", "ts", "cause")
        .agg(F.sum("count").alias("site_signals"), F.max("usual").alias("usual"))
        # Subtract one signal: it may come from the failing device and is not site-wide evidence.
        .withColumn(
            "score",
            _poisson_log_likelihood_ratio(
                F.col("site_signals") - 1, F.col("usual") * len(hour_buckets)
            ),
        )
        .filter(F.col("score") > 0)
    )


def compare_with_findings(
    ranking: DataFrame, findings: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Count failures by their top-ranked cause from :func:`rank_causes` and their recorded finding.

    Uses the latest finding across all of a failure's tickets, normalized to lower case.
    ``share`` is the fraction of all failures with the same finding.
    """
    ticket_findings = findings.filter(F.col("cause").isNotNull()).join(
        tickets, "failure_id"
    )
    latest_cause = F.max_by(F.lower(F.trim("cause")), "finding_id").alias("found_cause")
    latest_findings = ticket_findings.groupBy("device_id", "ts").agg(latest_cause)
    total_per_finding = F.sum("n_failures").over(Window.partitionBy("found_cause"))
    return (
        ranking.filter(F.col("cause_rank") == 1)
        .join(latest_findings, ["device_id", "ts"])
        .groupBy("found_cause", F.col("cause").alias("ranked_cause"))
        .agg(F.count("*").alias("n_failures"))
        .withColumn("share", F.col("n_failures") / total_per_finding)
    )
