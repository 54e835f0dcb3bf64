"""Jobs that train failure models on historical data and score the following period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, HOUR, WEEK, elapsed, utc_datetime
from faultcast.models import inputs
from faultcast.models.forests import estimate_remaining_time, score_samples
from faultcast.models.regression import logistic_odds_ratios
from faultcast.models.validation import (
    fit_before_cutoff,
    permutation_importance,
    walk_forward_validate,
    checkpoint_samples,
)
from faultcast.operators.alarm_quality import alarm_metrics
from faultcast.operators.alarms import suppress_alarms
from faultcast.operators.features import (
    SPREAD_MEASURES,
    add_error_counts,
    add_error_spread,
)
from faultcast.operators.samples import (
    NEXT_WEEK_RANGE,
    label_grid,
    build_labelled_grid,
    build_sample_grid,
)
from faultcast.plans.defaults import ALARM_COOLDOWN, CUTOFF, NEGATIVE_RATE
from faultcast.sources.fleet import Fleet
from faultcast.sources.workspace import materialize, resolve_output_location

ERROR_FEATURES = (*inputs.VOLUME_FEATURES, *inputs.SPREAD_FEATURES)


def _add_error_features(samples: DataFrame, fleet: Fleet) -> DataFrame:
    samples = inputs.add_volume_features(samples, fleet.errors())
    return inputs.add_spread_features(samples, fleet.addressed_errors(keep_copies=True))


def _build_interpretable_samples(fleet: Fleet) -> DataFrame:
    """Build labelled samples with interpretable features: error and faulty cell counts."""
    samples = build_labelled_grid(fleet.devices(), fleet.tickets())
    samples = add_error_counts(samples, fleet.addressed_errors(), [DAY, WEEK])
    measures = {"cells_7d": SPREAD_MEASURES["n_cells"]}
    return add_error_spread(
        samples, fleet.addressed_errors(keep_copies=True), WEEK, measures
    )


def failure_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    negative_rate: float = NEGATIVE_RATE,
    output_dir: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict failure probability from errors and telemetry for samples at or after the cutoff.

    The fitted model is saved to ``output_dir/model``. Pass that path as ``saved_model`` to score
    other samples in a later run without retraining.
    """
    fleet = Fleet(spark, data_dir)
    features = [*ERROR_FEATURES, *inputs.TELEMETRY_FEATURES]
    samples = _add_error_features(
        label_grid(build_sample_grid(fleet.devices()), fleet.tickets()), fleet
    )
    samples = inputs.add_telemetry_features(samples, fleet.events())

    if saved_model is not None:
        model = PipelineModel.load(saved_model)
    else:
        samples = checkpoint_samples(
            samples, features, cutoff, negative_rate=negative_rate
        )
        model = fit_before_cutoff(
            samples, features, cutoff, negative_rate=negative_rate
        )
        output = resolve_output_location(spark, output_dir, "failure_model_scores")
        model.write().overwrite().save((output / "model").path)
    scored = score_samples(model, samples.filter(F.col("t") >= F.lit(cutoff)))
    return scored.select("device_id", "t", "label", "score")


def train_score_and_alarm(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    negative_rate: float = NEGATIVE_RATE,
    threshold: float = 0.2,
    cooldown: timedelta = ALARM_COOLDOWN,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a classifier, raise alarms from the cutoff onward and evaluate them against failures.

    Alarm precision, failure recall and mean lead time are written to
    ``output_dir/alarm_report``.
    """
    fleet = Fleet(spark, data_dir)
    samples = _add_error_features(
        build_labelled_grid(fleet.devices(), fleet.tickets()), fleet
    )
    columns = ["failure_ts", *ERROR_FEATURES]
    samples = checkpoint_samples(samples, columns, cutoff, negative_rate=negative_rate)
    model = fit_before_cutoff(
        samples, ERROR_FEATURES, cutoff, negative_rate=negative_rate
    )
    scored = score_samples(model, samples.filter(F.col("t") >= F.lit(cutoff)))
    scored = materialize(scored.drop(*ERROR_FEATURES))
    alarms = materialize(
        suppress_alarms(scored.filter(F.col("score") >= threshold), cooldown)
    )

    alarm_flags = alarms.select("device_id", "t", F.lit(True).alias("raised"))
    report = alarm_metrics(
        scored.join(alarm_flags, ["device_id", "t"], "left"),
        F.col("raised"),
        fleet.failures(),
    )
    output = resolve_output_location(spark, output_dir, "train_score_and_alarm")
    report.write.mode("overwrite").parquet((output / "alarm_report").path)
    return alarms.select(
        "device_id",
        "t",
        "score",
        (F.col("label") == 1).alias("hit"),
        elapsed("t", "failure_ts", HOUR).alias("warning_hours"),
    )


def walk_forward_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = (
        utc_datetime(2024, 2, 1),
        utc_datetime(2024, 2, 8),
        utc_datetime(2024, 2, 15),
    ),
    depths: Sequence[int] = (3, 6),
    negative_rate: float = NEGATIVE_RATE,
) -> DataFrame:
    """Tune tree depth by retraining the classifier at each cutoff and testing on the next week."""
    fleet = Fleet(spark, data_dir)
    samples = _add_error_features(
        build_labelled_grid(fleet.devices(), fleet.tickets()), fleet
    )
    return walk_forward_validate(
        samples, ERROR_FEATURES, cutoffs, depths, WEEK, negative_rate=negative_rate
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    negative_rate: float = NEGATIVE_RATE,
) -> DataFrame:
    """Compute permutation feature importance for a failure classifier on the test set."""
    samples = _build_interpretable_samples(Fleet(spark, data_dir))
    samples = samples.withColumn("age_days", elapsed("observed_from", "t", DAY))
    features = ["errors_1d", "errors_7d", "cells_7d", "age_days", "site"]
    return permutation_importance(
        samples, features, cutoff, negative_rate=negative_rate
    )


def logistic_failure_odds(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.0005
) -> DataFrame:
    """Estimate failure odds ratios for recent error volume and spread, each as ln(1 + count)."""
    features = ["errors_1d", "errors_7d", "cells_7d"]
    samples = _build_interpretable_samples(Fleet(spark, data_dir))
    return logistic_odds_ratios(
        samples.withColumns({name: F.log1p(name) for name in features}),
        features,
        penalty,
    )


def time_to_failure_estimates(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate hours to failure for devices with recent errors, to prioritize repairs.

    Estimates are conditional on an upcoming failure.
    """
    fleet = Fleet(spark, data_dir)
    samples = materialize(
        _add_error_features(
            build_labelled_grid(fleet.devices(), fleet.tickets()), fleet
        )
        .filter(F.col("errors_3d") > 0)
        .select(
            "device_id",
            "t",
            elapsed("t", "failure_ts", HOUR).alias("actual_hours"),
            *ERROR_FEATURES,
        )
    )
    train = samples.filter(
        NEXT_WEEK_RANGE.ends_by(cutoff) & F.col("actual_hours").isNotNull()
    )
    test = samples.filter(F.col("t") >= F.lit(cutoff))
    estimates = estimate_remaining_time(
        train, test, ERROR_FEATURES, "actual_hours", "predicted_hours"
    )
    return estimates.drop(*ERROR_FEATURES)
