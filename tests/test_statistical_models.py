"""Tests for the statistical models, each checked against a row-level reference implementation."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from faultcast.models.daily_health import error_level_segments
from faultcast.models.regression import logistic_odds_ratios
from faultcast.models.weibull import fit_weibull
from faultcast.plans.catalog import JOBS
from faultcast.plans.diagnosis import EVENT_KINDS
from tests.support import assert_rows, at, query, collect_sorted_rows, to_pandas

parametrize_fleets = pytest.mark.parametrize("fleet", ["sf0.01", "awkward"])


def fit_weibull_by_bisection(
    durations: np.ndarray, failed: np.ndarray
) -> tuple[float, float]:
    normalized = durations / durations.max()
    low, high = 1e-3, 1e9
    for _ in range(200):
        shape = np.sqrt(low * high)
        powers = normalized**shape
        gradient = (
            1 / shape
            + np.log(normalized[failed]).mean()
            - powers @ np.log(normalized) / powers.sum()
        )
        low, high = (shape, high) if gradient > 0 else (low, shape)
    return shape, durations.max() * (powers.sum() / failed.sum()) ** (1 / shape)


@parametrize_fleets
def test_weibull_fit_solves_likelihood_equation(spark, fleet_dir, fleet):
    lifetimes = query(
        fleet_dir(fleet),
        """SELECT model, min(ts) IS NOT NULL AS failed,
            (epoch_us(coalesce(min(ts), observed_to)) - epoch_us(observed_from)) / 8.64e10 AS days
        FROM inventory d LEFT JOIN tickets f
            ON f.device_id = d.device_id AND ts > observed_from AND ts < observed_to
        WHERE observed_from < observed_to
        GROUP BY d.device_id, model, observed_from, observed_to""",
    )
    expected = []
    for model, group in lifetimes.groupby("model", dropna=False):
        fit = (None, None)
        if group.days[group.failed].nunique() >= 5:
            fit = fit_weibull_by_bisection(
                group.days.to_numpy(), group.failed.to_numpy()
            )
        expected.append(
            (None if pd.isna(model) else model, len(group), group.failed.sum(), *fit)
        )
    assert any(shape for *_, shape, _ in expected)
    assert_rows(JOBS["weibull_lifetime_fit"](spark, fleet_dir(fleet)), expected)


@pytest.mark.parametrize(
    "durations",
    [
        [30 + minutes / 1440 for minutes in range(6)],
        [10.0**exponent for exponent in range(-9, 4)],
    ],
)
def test_weibull_fit_is_accurate_for_extreme_shapes(spark, durations):
    lifetimes_df = spark.createDataFrame(
        [(1, days, True) for days in durations],
        "site int, duration_days double, failed boolean",
    )
    fit = fit_weibull_by_bisection(np.array(durations), np.full(len(durations), True))
    assert_rows(
        fit_weibull(lifetimes_df, "site", 5),
        [(1, len(durations), len(durations), *fit)],
    )


@parametrize_fleets
def test_cox_fit_has_zero_penalised_gradient(spark, fleet_dir, fleet):
    cohort = query(
        fleet_dir(fleet),
        """WITH cohort AS (
            SELECT device_id, observed_to, (SELECT min(ts) FROM tickets f WHERE f.device_id =
                d.device_id AND ts >= '2024-01-15' AND ts < observed_to) AS failed_at
            FROM inventory d WHERE observed_from <= '2024-01-15' AND observed_to > '2024-01-15')
        SELECT failed_at IS NOT NULL AS failed,
            coalesce(failed_at, observed_to)::DATE - DATE '2024-01-15' AS day, count(ts) AS errors,
            count(DISTINCT (dimm, bank, row_id)) FILTER (ts NOTNULL) AS "rows",
            count(DISTINCT (dimm, bank, col_id)) FILTER (ts NOTNULL) AS cols
        FROM cohort c LEFT JOIN addressed_errors e
            ON e.device_id = c.device_id AND ts >= '2024-01-01' AND ts < '2024-01-15'
        GROUP BY c.device_id, failed_at, observed_to""",
    )
    result = to_pandas(JOBS["cox_hazard_ratios"](spark, fleet_dir(fleet)))
    coefficients = np.log(result.hazard_ratio)
    x = np.log1p(cohort[result.feature].to_numpy())
    gradient = -coefficients.to_numpy()
    for device_idx in np.flatnonzero(cohort.failed):
        risks = (
            np.exp(x @ coefficients) * (cohort.day >= cohort.day[device_idx]).to_numpy()
        )
        gradient += x[device_idx] - risks @ x / risks.sum()
    assert np.abs(gradient).max() < 1e-7
    assert set(zip(result.n_devices, result.n_failed)) == {
        (len(cohort), cohort.failed.sum())
    }


@parametrize_fleets
def test_logistic_fit_has_zero_penalised_gradient(spark, fleet_dir, fleet):
    samples = query(
        fleet_dir(fleet),
        """SELECT positive, count(*) FILTER (ts >= t - INTERVAL 1 DAY) AS errors_1d,
            count(ts) AS errors_7d,
            count(DISTINCT (dimm, bank, row_id, col_id)) FILTER (ts NOTNULL) AS cells_7d
        FROM labelled_grid g LEFT JOIN addressed_errors e
            ON e.device_id = g.device_id AND ts >= t - INTERVAL 7 DAY AND ts < t
        GROUP BY g.device_id, t, positive""",
    )
    result = to_pandas(JOBS["logistic_failure_odds"](spark, fleet_dir(fleet)))
    x = (
        np.log1p(samples.drop(columns="positive"))
        .assign(intercept=1.0)[result.term]
        .to_numpy()
    )
    coefficients = np.log(result.odds_ratio.to_numpy())
    residuals = 1 / (1 + np.exp(-x @ coefficients)) - samples.positive.to_numpy()
    gradient = residuals @ x / len(x) + 0.001 * coefficients * (
        result.term != "intercept"
    )
    assert np.abs(gradient).max() < 1e-10
    assert set(zip(result.n_samples, result.n_positive)) == {
        (len(x), samples.positive.sum())
    }


def test_logistic_fit_handles_perfect_separation_and_requires_both_classes(spark):
    df = spark.createDataFrame([(0.0, 0)] * 50 + [(20.0, 1)], "x double, label int")
    odds = {
        row.term: row.odds_ratio
        for row in logistic_odds_ratios(df, ["x"], 0.0005).collect()
    }
    assert odds["intercept"] < 0.01 and 1 < odds["x"] < 10
    single_class_df = logistic_odds_ratios(df.where("label = 0"), ["x"], 0.0005)
    assert_rows(single_class_df, [("intercept", None, 50, 0), ("x", None, 50, 0)])


@parametrize_fleets
def test_recalibration_matches_isotonic_regression(spark, fleet_dir, fleet):
    counts = query(
        fleet_dir(fleet),
        "SELECT score, count(*) AS n, count(*) FILTER (positive) AS hits FROM labelled_scores "
        "GROUP BY score",
    ).sort_values("score")
    cum_n, cum_hits = (
        np.concatenate([[0], counts[column].cumsum()]) for column in ("n", "hits")
    )
    with np.errstate(invalid="ignore"):
        pooled_rates = (cum_hits[None, :] - cum_hits[:, None]) / (
            cum_n[None, :] - cum_n[:, None]
        )
    fit = [
        pooled_rates[: index + 1, index + 1 :].min(axis=1).max()
        for index in range(len(counts))
    ]
    assert_rows(
        JOBS["recalibrate_scores"](spark, fleet_dir(fleet)),
        zip(counts.score, counts.n, counts.hits, fit),
    )


def segment_lengths(levels: list[int]) -> list[int]:
    def cost(segment: list[int]) -> Fraction:
        return sum(level**2 for level in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    gains = {
        i: cost(levels) - cost(levels[:i]) - cost(levels[i:])
        for i in range(1, len(levels))
    }
    best_split = max(gains, key=gains.get, default=None)
    if best_split is None or gains[best_split] <= 10:
        return [len(levels)]
    return segment_lengths(levels[:best_split]) + segment_lengths(levels[best_split:])


@parametrize_fleets
def test_change_points_match_exact_binary_segmentation(spark, fleet_dir, fleet):
    daily_counts = query(
        fleet_dir(fleet),
        """SELECT d.device_id, day, count(ts) AS n FROM whole_days d
        LEFT JOIN errors e ON e.device_id = d.device_id AND ts::DATE = day GROUP BY ALL""",
    )
    expected = []
    for device_id, series in daily_counts.sort_values("day").groupby("device_id"):
        levels = [n.bit_length() for n in series.n.tolist()]
        start = 0
        for length in segment_lengths(levels):
            segment = series.iloc[start : start + length]
            mean = np.mean(levels[start : start + length])
            expected.append(
                (device_id, segment.day.min(), segment.day.max(), segment.n.sum(), mean)
            )
            start += length
    assert_rows(JOBS["error_rate_change_points"](spark, fleet_dir(fleet)), expected)


def test_segment_is_not_split_when_gain_equals_min_gain(spark):
    devices_df = spark.createDataFrame(
        [(1, at(0), at(4))], ["device_id", "observed_from", "observed_to"]
    )
    errors_df = spark.createDataFrame([(1, at(2)), (1, at(3))] * 4, ["device_id", "ts"])
    assert error_level_segments(devices_df, errors_df, min_gain=9).count() == 1
    assert_rows(
        error_level_segments(devices_df, errors_df, min_gain=8).select("mean_level"),
        [(0.0,), (3.0,)],
    )


@parametrize_fleets
def test_event_mix_score_matches_pca_reconstruction_error(spark, fleet_dir, fleet):
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{kind}')" for kind in EVENT_KINDS
    )
    keys = ["device_id", "week_start"]
    weekly_counts = query(
        fleet_dir(fleet),
        f"""SELECT device_id, date_trunc('week', ts)::DATE AS week_start, {count_exprs}
        FROM device_events WHERE kind IN {EVENT_KINDS} GROUP BY ALL""",
    )
    weekly_counts = weekly_counts.set_index(keys).sort_index()
    vectors = (np.log1p(weekly_counts) - np.log1p(weekly_counts).mean()).to_numpy()
    components = np.linalg.svd(vectors, full_matrices=False).Vh[:3]
    scored = to_pandas(JOBS["event_mix_anomalies"](spark, fleet_dir(fleet)))
    result = scored.set_index(keys).sort_index()
    assert result.n_events.equals(weekly_counts.sum(axis=1))
    expected = ((vectors - vectors @ components.T @ components) ** 2).sum(axis=1)
    np.testing.assert_allclose(result.anomaly_score, expected, atol=1e-9)


@pytest.mark.parametrize("fleet", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_clustering_has_low_inertia_and_assigns_nearest_centroid(
    spark, fleet_dir, fleet
):
    result_df = JOBS["device_error_clusters"](spark, fleet_dir(fleet))
    expected = query(
        fleet_dir(fleet),
        """SELECT device_id, count(*), count(DISTINCT (dimm, bank, row_id)),
            count(DISTINCT (dimm, bank, col_id)), count(DISTINCT ts::DATE)
        FROM addressed_errors GROUP BY device_id""",
    )
    assert_rows(result_df.drop("cluster"), expected.itertuples(index=False))

    devices = to_pandas(result_df)
    features = np.log1p(devices.drop(columns=["device_id", "cluster"]))
    centroids = features.groupby(devices.cluster).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(devices)), devices.cluster]
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.n_errors.is_monotonic_increasing
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_f1_confidence_interval_approximates_device_level_bootstrap(spark, fleet_dir):
    data_dir = fleet_dir("sf0.01")
    samples = query(data_dir, "SELECT device_id, score, positive FROM labelled_scores")
    result = collect_sorted_rows(JOBS["f1_confidence_interval"](spark, data_dir))
    assert result == collect_sorted_rows(
        JOBS["f1_confidence_interval"](spark, data_dir)
    )
    for threshold, n_devices, f1, f1_low, f1_high in result:
        predicted = (samples.score >= threshold).astype(int)
        f1_terms = pd.DataFrame(
            {
                "top": 2 * predicted * samples.positive,
                "bottom": predicted + samples.positive,
            }
        )
        numer, denom = f1_terms.groupby(samples.device_id).sum().to_numpy().T
        draws = np.random.default_rng(0).integers(len(numer), size=(10_000, len(numer)))
        low, high = np.percentile(
            numer[draws].sum(axis=1) / denom[draws].sum(axis=1), [2.5, 97.5]
        )
        assert (n_devices, f1) == (len(numer), pytest.approx(numer.sum() / denom.sum()))
        assert (f1_low, f1_high) == pytest.approx((low, high), abs=0.1 * (high - low))
