"""Jobs that evaluate the production predictor's scores against subsequent failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import utc_date, utc_midnight, week_start
from faultcast.models.calibration import isotonic_calibration
from faultcast.operators import alarm_quality, evaluation
from faultcast.operators.features import add_error_counts, error_count_name
from faultcast.operators.samples import label_scores
from faultcast.plans.defaults import ALARM_THRESHOLD, RULE_MIN_ERRORS, RULE_WINDOW
from faultcast.sources.fleet import Fleet


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = Fleet(spark, data_dir)
    return label_scores(fleet.scores(), fleet.devices(), fleet.tickets())


def _load_nightly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_labelled_scores(spark, data_dir).filter(
        F.col("t") == utc_midnight(utc_date("t"))
    )


def sample_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (0.1, 0.3, 0.5, 0.7, 0.9),
) -> DataFrame:
    """Compute precision, recall and F1 at each threshold, per hardware model."""
    return evaluation.classification_metrics(
        _load_labelled_scores(spark, data_dir), thresholds, ["model"]
    )


def alarm_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Compute alarm precision, failure recall and warning lead time."""
    samples = _load_labelled_scores(spark, data_dir)
    failures = Fleet(spark, data_dir).failures()
    return alarm_quality.alarm_metrics(samples, F.col("score") >= threshold, failures)


def warning_time_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ALARM_THRESHOLD,
    notice_hours: Sequence[int] = (1, 6, 24, 48, 96),
) -> DataFrame:
    """Compute failure recall at the lead times needed to migrate workloads or order parts."""
    samples = _load_labelled_scores(spark, data_dir)
    failures = Fleet(spark, data_dir).failures()
    is_alarm = F.col("score") >= threshold
    return alarm_quality.warning_time_profile(samples, is_alarm, failures, notice_hours)


def predictor_rule_agreement(
    spark: SparkSession, data_dir: str, *, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Compare midnight predictor and error-rule flags with each other and with the labels."""
    errors = Fleet(spark, data_dir).errors()
    samples = add_error_counts(
        _load_nightly_scores(spark, data_dir), errors, [RULE_WINDOW]
    )
    flags = {
        "rule_flag": F.col(error_count_name(RULE_WINDOW)) >= RULE_MIN_ERRORS,
        "predictor_flag": F.col("score") >= threshold,
    }
    return evaluation.flag_agreement(samples, flags)


def alarm_policy_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (0.3, 0.5, 0.7),
    cooldown_days: Sequence[int] = (1, 3, 7),
) -> DataFrame:
    """Count alarms raised and failures detected for each combination of threshold and cooldown."""
    samples = _load_labelled_scores(spark, data_dir)
    failures = Fleet(spark, data_dir).failures()
    return alarm_quality.policy_sweep(samples, failures, thresholds, cooldown_days)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold, and flag the one with the best F1."""
    return evaluation.precision_recall_curve(_load_labelled_scores(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision (threshold-independent) per hardware model and week."""
    scores = _load_labelled_scores(spark, data_dir).withColumn(
        "week_start", week_start("t")
    )
    return evaluation.ranking_quality(scores, ["model", "week_start"])


def score_calibration(
    spark: SparkSession, data_dir: str, *, bands: int = 10
) -> DataFrame:
    """Compare the predicted probability with the observed failure rate in each score band."""
    return evaluation.score_calibration(_load_labelled_scores(spark, data_dir), bands)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from raw scores to calibrated failure probabilities."""
    return isotonic_calibration(_load_labelled_scores(spark, data_dir))


def inspection_budget_yield(
    spark: SparkSession, data_dir: str, *, budgets: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Count upcoming failures found by inspecting the top N% of devices by risk each midnight."""
    return evaluation.inspection_yield(_load_nightly_scores(spark, data_dir), budgets)


def f1_confidence_interval(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[float] = (0.3, 0.5, 0.7)
) -> DataFrame:
    """Compute F1 with a 95% confidence interval.

    Resampling is done at the device level because a device's samples are not independent.
    """
    return evaluation.f1_confidence_interval(
        _load_labelled_scores(spark, data_dir), thresholds
    )
