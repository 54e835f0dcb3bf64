"""Jobs that analyze the reliability of the fleet and its hardware models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import WEEK, utc_datetime
from faultcast.models import regression
from faultcast.models.daily_health import forecast_failure_probability
from faultcast.models.forecast import weekly_failure_forecast
from faultcast.models.unsupervised import error_profiles
from faultcast.models.weibull import fit_weibull
from faultcast.operators import reliability
from faultcast.sources.fleet import Fleet


def fleet_failure_rates(
    spark: SparkSession, data_dir: str, *, dims: Sequence[str] = ("model", "site")
) -> DataFrame:
    """Compute failures per observed device-year by hardware model and site, with subtotals."""
    fleet = Fleet(spark, data_dir)
    return reliability.compute_failure_rates(fleet.devices(), fleet.failures(), dims)


def survival_curve(
    spark: SparkSession, data_dir: str, *, by: str = "model"
) -> DataFrame:
    """Estimate the survival probability by day for each hardware model."""
    fleet = Fleet(spark, data_dir)
    return reliability.estimate_survival_curve(
        reliability.compute_lifetimes(fleet.devices(), fleet.tickets()), by
    )


def survival_log_rank(
    spark: SparkSession, data_dir: str, *, by: str = "model"
) -> DataFrame:
    """Compare each hardware model's survival with the rest of the fleet using a log-rank test."""
    fleet = Fleet(spark, data_dir)
    return reliability.run_log_rank_test(
        reliability.compute_lifetimes(fleet.devices(), fleet.tickets()), by
    )


def weibull_lifetime_fit(
    spark: SparkSession, data_dir: str, *, by: str = "model", min_durations: int = 5
) -> DataFrame:
    """Fit a Weibull distribution per hardware model to distinguish early failures from wear-out."""
    fleet = Fleet(spark, data_dir)
    lifetimes = reliability.compute_lifetimes(
        fleet.devices(), fleet.tickets(), from_start=False
    )
    return fit_weibull(lifetimes, by, min_durations)


def cox_hazard_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    landmark: datetime = utc_datetime(2024, 1, 15),
    window: timedelta = 2 * WEEK,
) -> DataFrame:
    """Estimate Cox hazard ratios for failure after ``landmark`` by prior error count and spread."""
    fleet = Fleet(spark, data_dir)
    landmark_ts = F.lit(landmark)
    eligible_devices = fleet.devices().filter(F.col("observed_from") <= landmark_ts)
    cohort = eligible_devices.withColumn("observed_from", landmark_ts)
    in_window = (F.col("ts") >= F.lit(landmark - window)) & (F.col("ts") < landmark_ts)
    recent_errors = fleet.addressed_errors().filter(in_window)
    features = ["errors", "rows", "cols"]
    lifetimes = (
        reliability.compute_lifetimes(cohort, fleet.tickets())
        .join(error_profiles(recent_errors), "device_id", "left")
        .withColumns({name: F.log1p(f"n_{name}") for name in features})
        .fillna(0.0, features)
    )
    return regression.cox_hazard_ratios(lifetimes, features, penalty=0.5)


def repeat_failure_rates(
    spark: SparkSession, data_dir: str, *, within: timedelta = WEEK, by: str = "model"
) -> DataFrame:
    """Compute the repeat failure rate within the given period and the time between failures."""
    fleet = Fleet(spark, data_dir)
    return reliability.compute_repeat_failure_rates(
        fleet.devices(), fleet.failures(), within, by
    )


def monthly_error_rates(
    spark: SparkSession, data_dir: str, *, by: str = "model"
) -> DataFrame:
    """Compute error incidence and errors per observed device-day by hardware model and month."""
    fleet = Fleet(spark, data_dir)
    return reliability.compute_monthly_error_rates(fleet.devices(), fleet.errors(), by)


def health_state_outlook(
    spark: SparkSession, data_dir: str, *, high_errors: int = 10, max_days: int = 30
) -> DataFrame:
    """Forecast failure probability up to ``max_days`` ahead from daily health state transitions."""
    fleet = Fleet(spark, data_dir)
    return forecast_failure_probability(
        fleet.devices(), fleet.errors(), fleet.tickets(), high_errors, max_days
    )


def site_failure_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    week_starts: Sequence[datetime] = (
        utc_datetime(2024, 2, 5),
        utc_datetime(2024, 2, 12),
        utc_datetime(2024, 2, 19),
    ),
) -> DataFrame:
    """Return forecast and actual failures per site and week, for planning spare parts and staff."""
    fleet = Fleet(spark, data_dir)
    return weekly_failure_forecast(
        fleet.devices(), fleet.errors(), fleet.failures(), "site", week_starts
    )


def error_shift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose weekly changes in error incidence into rate and mix effects by model and site."""
    fleet = Fleet(spark, data_dir)
    dims = ["model", "site"]
    incidence = reliability.compute_weekly_incidence(
        fleet.devices(), fleet.errors(keep_copies=True), dims
    )
    return reliability.decompose_incidence_change(incidence, dims)
