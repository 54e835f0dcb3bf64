"""Jobs for rule-based device scoring, risk ranking and alarm generation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from faultcast.functions.clock import DAY, WEEK
from faultcast.operators import alarms
from faultcast.operators.features import add_telemetry_summary
from faultcast.plans.defaults import ALARM_COOLDOWN, ALARM_THRESHOLD
from faultcast.plans.features import trailing_features
from faultcast.sources.fleet import Fleet

# Each rule maps a feature to the minimum value that triggers it.
BASELINE_RULES = {"errors_1d": 1, "errors_3d": 3, "errors_7d": 10, "temp_max": 70}


def rule_scores(
    spark: SparkSession, data_dir: str, *, rules: Mapping[str, float] = BASELINE_RULES
) -> DataFrame:
    """Score each sample by the fraction of threshold rules it meets, as a baseline for models."""
    error_counts = trailing_features(spark, data_dir, windows=[DAY, 3 * DAY, WEEK])
    events = Fleet(spark, data_dir).events(keep_copies=True)
    return alarms.add_rule_scores(
        add_telemetry_summary(error_counts, events, 3 * DAY).drop("temp_mean"), rules
    )


def top_risk(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` devices by risk at each scoring time."""
    return alarms.top_risk(Fleet(spark, data_dir).scores(keep_copies=True), k)


def suppress_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ALARM_THRESHOLD,
    cooldown: timedelta = ALARM_COOLDOWN,
) -> DataFrame:
    """Return alarms for scores at or above ``threshold``, except during a device's cooldown."""
    scores = Fleet(spark, data_dir).scores()
    return alarms.suppress_alarms(scores.filter(scores.score >= threshold), cooldown)
