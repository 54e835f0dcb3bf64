"""Jobs for failure root cause analysis and for detecting anomalous devices and sites."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, HOUR, MINUTE, WEEK
from faultcast.models import unsupervised
from faultcast.operators import patterns, postmortem, power, root_cause, thermal
from faultcast.operators.logs import parse_log_lines
from faultcast.operators.samples import build_labelled_grid
from faultcast.sources.fleet import Fleet

EVENT_KINDS = (
    "temp",
    "load",
    "power",
    "fan",
    "disk",
    "link",
    "kernel",
    "error",
    "throttle",
    "reboot",
)


def failure_precursors(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[timedelta] = (HOUR, DAY, WEEK),
) -> DataFrame:
    """Summarise the errors preceding each failure and identify the suspect memory module."""
    fleet = Fleet(spark, data_dir)
    return postmortem.failure_precursors(
        fleet.failures(), fleet.errors(keep_copies=True), windows
    )


def repair_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = WEEK,
    cured_share: float = 0.1,
) -> DataFrame:
    """Check whether memory errors stopped after each failure, to identify ineffective repairs."""
    fleet = Fleet(spark, data_dir)
    errors = fleet.errors(keep_copies=True)
    return postmortem.repair_outcomes(
        fleet.failures(), errors, fleet.devices(), window, cured_share
    )


def similar_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    tolerance: float = 0.05,
    slack: float = 0.2,
) -> DataFrame:
    """Match each failure to those on other devices with the most similar prior week of errors."""
    fleet = Fleet(spark, data_dir)
    errors = fleet.addressed_errors(keep_copies=True)
    profiles = postmortem.build_failure_profiles(fleet.failures(), errors, WEEK, DAY)
    return postmortem.similar_failures(profiles, k, tolerance, slack)


def incident_root_cause_ranking(
    spark: SparkSession, data_dir: str, *, window: timedelta = 3 * DAY
) -> DataFrame:
    """Rank each failure's likely root causes (e.g. memory, cooling, power) using all signals."""
    fleet = Fleet(spark, data_dir)
    feeds = [fleet.events(keep_copies=True), parse_log_lines(fleet.table("log_lines"))]
    signals = root_cause.extract_cause_signals(fleet.errors(keep_copies=True), feeds)
    return root_cause.rank_causes(fleet.failures(), signals, fleet.devices(), window)


def root_cause_agreement(
    spark: SparkSession, data_dir: str, *, window: timedelta = 3 * DAY
) -> DataFrame:
    """Measure how often the top-ranked root cause matches the technician's finding."""
    fleet = Fleet(spark, data_dir)
    ranking = incident_root_cause_ranking(spark, data_dir, window=window)
    findings = fleet.table("failure_findings")
    return root_cause.compare_with_findings(ranking, findings, fleet.tickets())


def power_dip_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = WEEK,
    band_starts: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Compute next-week failure risk by a device's isolated (not site-wide) voltage dip count."""
    fleet = Fleet(spark, data_dir)
    dips = power.find_isolated_dips(fleet.power_dips(), fleet.devices())
    samples = build_labelled_grid(fleet.devices(), fleet.tickets())
    return power.compute_failure_risk_by_dips(samples, dips, window, band_starts)


def site_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    min_devices: int = 3,
    min_share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Detect hours when many devices at a site report one event kind, with concurrent failures."""
    fleet = Fleet(spark, data_dir)
    return patterns.site_incidents(
        fleet.events(keep_copies=True),
        fleet.devices(),
        fleet.tickets(),
        HOUR,
        min_devices,
        min_share,
    )


def frequent_event_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = 30 * MINUTE,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine frequent sequences of event kinds, such as fan, temp, throttle."""
    return patterns.mine_frequent_sequences(
        Fleet(spark, data_dir).events(keep_copies=True), gap, min_support
    )


def failure_code_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_codes: int = 3,
) -> DataFrame:
    """Mine association rules between a day's event codes and a failure in the following week."""
    fleet = Fleet(spark, data_dir)
    return patterns.failure_code_rules(
        fleet.events(keep_copies=True),
        fleet.devices(),
        fleet.tickets(),
        min_baskets,
        min_support,
        max_codes,
    )


def temperature_error_rates(
    spark: SparkSession, data_dir: str, *, band_width: int = 10
) -> DataFrame:
    """Compute memory error rates by daily peak temperature, excluding out-of-range readings."""
    fleet = Fleet(spark, data_dir)
    is_valid_temp = (
        (F.col("kind") == "temp") & (F.col("value") >= 0) & (F.col("value") < 150)
    )
    temperatures = fleet.events(keep_copies=True).filter(is_valid_temp)
    return thermal.compute_temperature_error_rates(
        temperatures, fleet.errors(), band_width
    )


def peer_temperature_outliers(
    spark: SparkSession, data_dir: str, *, min_readings: int = 3, limit: float = 5.0
) -> DataFrame:
    """Flag temperature outliers among devices of the same hardware model."""
    fleet = Fleet(spark, data_dir)
    temperatures = fleet.readings().filter(F.col("kind") == "temp")
    return thermal.detect_peer_outliers(
        temperatures, fleet.devices(), min_readings, limit, "model"
    )


def device_error_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Cluster devices by the volume, spread and persistence of their errors."""
    profiles = unsupervised.error_profiles(Fleet(spark, data_dir).addressed_errors())
    return unsupervised.cluster_profiles(profiles, k)


def event_mix_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = EVENT_KINDS,
    components: int = 3,
) -> DataFrame:
    """Score anomalies in each device's weekly event mix against the fleet's dominant patterns."""
    return unsupervised.event_mix_anomalies(
        Fleet(spark, data_dir).events(), kinds, components
    )
