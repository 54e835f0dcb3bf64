"""Tests for model accuracy on a held-out period and for the absence of temporal data leakage."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, utc_datetime
from faultcast.models.forests import (
    estimate_remaining_time,
    fit_failure_model,
    score_samples,
)
from faultcast.operators.evaluation import classification_metrics
from faultcast.plans.catalog import JOBS
from faultcast.plans.defaults import CUTOFF
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import (
    assert_rows,
    query,
    roc_auc,
    collect_sorted_rows,
    to_pandas,
    write_fleet,
)


@pytest.fixture(scope="module")
def large_fleet(fleet_dir):
    return fleet_dir("sf0.1")


@pytest.fixture(scope="module")
def held_out(large_fleet):
    return query(large_fleet, "SELECT * FROM labelled_grid WHERE t >= '2024-02-08'")


def write_truncated_fleet(tmp_path, cutoff, *feeds):
    """Write the edge-case fleet, dropping rows at or after ``cutoff`` from the given feeds."""
    tables = generate_edge_case_tables()
    for feed in feeds:
        tables[feed] = [
            row for row in tables[feed] if row["ts"] is None or row["ts"] < cutoff
        ]
    return write_fleet(tmp_path / "cut", **tables)


def make_synthetic_samples(spark, first_id):
    error_count = F.pmod(F.hash("id"), 8)
    return spark.range(first_id, first_id + 2000).select(
        F.col("id").alias("device_id"),
        F.lit(CUTOFF).alias("t"),
        error_count.alias("errors_3d"),
        F.when(F.col("id") % 3 > 0, F.pmod(F.xxhash64("id"), 50)).alias("noise"),
        F.lit(None).cast("double").alias("never_measured"),
        (error_count >= 3).cast("int").alias("label"),
        F.lit(1.0).alias("weight"),
    )


def test_classifier_learns_synthetic_signal_regardless_of_input_partitioning(spark):
    feature_cols = ["errors_3d", "noise", "never_measured"]
    train_df = make_synthetic_samples(spark, 0)
    test_df = make_synthetic_samples(spark, 2000)
    scored_df = score_samples(fit_failure_model(train_df, feature_cols), test_df)
    assert classification_metrics(scored_df, [0.5]).first().f1 > 0.95
    refitted_model = fit_failure_model(train_df.repartition(3), feature_cols)
    assert collect_sorted_rows(
        score_samples(refitted_model, test_df)
    ) == collect_sorted_rows(scored_df)


def test_training_partitions_are_balanced_when_most_devices_have_no_errors(
    spark, monkeypatch
):
    def get_partition_sizes(_, df):
        return [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]

    monkeypatch.setattr(Pipeline, "fit", get_partition_sizes)
    is_active = (F.col("device_id") % 10 == 0).cast("int")
    masked_cols = {name: F.col(name) * is_active for name in ("errors_3d", "label")}
    partition_sizes = fit_failure_model(
        make_synthetic_samples(spark, 0).withColumns(masked_cols), ["errors_3d"]
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 2 * 2000 / 8


def test_missing_features_are_imputed_from_real_samples_even_without_failures(spark):
    healthy_df = make_synthetic_samples(spark, 0).withColumns(
        {"label": F.lit(0), "noise": F.lit(5.0)}
    )
    model = fit_failure_model(healthy_df, ["noise"])
    assert model.stages[0].surrogateDF.first().noise == 5.0
    assert score_samples(model, healthy_df).agg(F.max("score")).first()[0] < 0.01


def test_remaining_time_is_null_without_training_samples(spark):
    samples_df = spark.createDataFrame(
        [(7, CUTOFF, 1, 5.0)], ["device_id", "t", "errors", "hours"]
    )
    estimates_df = estimate_remaining_time(
        samples_df.limit(0), samples_df, ["errors"], "hours", "estimate"
    )
    assert_rows(estimates_df, [(7, CUTOFF, 1, 5.0, None)])


def test_failure_scores_meet_auc_and_calibration_thresholds(
    spark, large_fleet, held_out, folder
):
    scores = to_pandas(
        JOBS["failure_model_scores"](spark, large_fleet, output_dir=folder.path)
    )
    labelled = scores.dropna(subset="label")
    assert len(scores) == len(
        query(large_fleet, "SELECT 1 FROM grid WHERE t >= '2024-02-08'")
    )
    assert (len(labelled), labelled.label.sum()) == (
        len(held_out),
        held_out.positive.sum(),
    )
    assert scores.score.between(0, 1).all()
    assert roc_auc(labelled.score, labelled.label) >= 0.7
    assert 1 / 2 < labelled.score.mean() / labelled.label.mean() < 2

    rescored_df = JOBS["failure_model_scores"](
        spark, large_fleet, saved_model=(folder / "model").path
    )
    assert sorted(to_pandas(rescored_df).score) == sorted(scores.score)


@pytest.mark.parametrize(
    "name, outcome",
    [("failure_model_scores", "label"), ("time_to_failure_estimates", "actual_hours")],
)
def test_failures_at_or_after_cutoff_do_not_leak_into_predictions(
    spark, fleet_dir, tmp_path, name, outcome
):
    full_data_predictions = collect_sorted_rows(
        JOBS[name](spark, fleet_dir("awkward")).drop(outcome)
    )
    assert full_data_predictions == collect_sorted_rows(
        JOBS[name](spark, write_truncated_fleet(tmp_path, CUTOFF, "failures")).drop(
            outcome
        )
    )


def test_model_alarms_beat_base_rate_and_respect_cooldown(
    spark, large_fleet, held_out, folder
):
    alarms = to_pandas(
        JOBS["train_score_and_alarm"](spark, large_fleet, output_dir=folder.path)
    )
    true_alarms = alarms[alarms.hit]
    assert alarms.score.between(0.2, 1).all()
    assert alarms.sort_values("t").groupby("device_id").t.diff().min() >= 3 * DAY
    assert alarms.hit.equals(alarms.warning_hours.between(1, 169, inclusive="left"))
    assert alarms.hit.mean() >= 4 * held_out.positive.mean()
    assert (
        true_alarms.device_id.nunique()
        >= 0.3 * held_out.device_id[held_out.positive].nunique()
    )

    report = spark.read.parquet((folder / "alarm_report").path).first()
    assert (report.n_alarms, report.n_true_alarms) == (len(alarms), len(true_alarms))
    assert 0.3 <= report.recall <= 1 and 1 <= report.mean_warning_hours < 169


def test_walk_forward_evaluates_each_depth_on_week_after_each_cutoff(
    spark, large_fleet
):
    trials = to_pandas(JOBS["walk_forward_tuning"](spark, large_fleet))
    assert len(trials) == 6 and (trials.roc_auc >= 0.65).all()
    assert trials.is_best.equals(
        trials.max_depth == trials.groupby("max_depth").roc_auc.mean().idxmax()
    )
    for trial in trials.itertuples():
        test_filter = f"t >= '{trial.cutoff}' AND t < DATE '{trial.cutoff}' + 7"
        split_sizes = query(
            large_fleet,
            f"""SELECT count(*) FILTER (t + INTERVAL 169 HOUR <= '{trial.cutoff}'),
                count(*) FILTER ({test_filter}), count(*) FILTER ({test_filter} AND positive)
            FROM labelled_grid""",
        )
        assert [trial.n_train, trial.n_test, trial.n_test_positive] == split_sizes.iloc[
            0
        ].tolist()


def test_error_feature_has_highest_importance(spark, large_fleet, held_out):
    result = to_pandas(JOBS["feature_importance"](spark, large_fleet)).set_index(
        "feature"
    )
    assert set(result.index) == {
        "errors_1d",
        "errors_7d",
        "cells_7d",
        "age_days",
        "site",
    }
    assert (result.n_test == len(held_out)).all() and result.base_auc.nunique() == 1
    assert result.base_auc.iloc[0] >= 0.7
    assert result.importance.idxmax() in {"errors_1d", "errors_7d", "cells_7d"}


def test_time_to_failure_is_no_worse_than_training_median_baseline(spark, large_fleet):
    estimates = to_pandas(JOBS["time_to_failure_estimates"](spark, large_fleet))
    samples = query(
        large_fleet,
        """SELECT t >= '2024-02-08' AS test, t + INTERVAL 169 HOUR <= '2024-02-08' AS train,
            (SELECT epoch(min(ts) - t) / 3600 FROM tickets f WHERE f.device_id = g.device_id
                AND ts >= t + INTERVAL 1 HOUR AND ts < t + INTERVAL 169 HOUR) AS hours
        FROM labelled_grid g JOIN grid_errors USING (device_id, t) WHERE errors_3d > 0""",
    )
    assert (
        len(estimates) == samples.test.sum()
        and estimates.predicted_hours.between(1, 169).all()
    )
    assert estimates.actual_hours.sum() == pytest.approx(
        samples.hours[samples.test].sum()
    )
    baseline_mae = (
        (estimates.actual_hours - samples.hours[samples.train].median()).abs().mean()
    )
    assert (
        estimates.actual_hours - estimates.predicted_hours
    ).abs().mean() <= baseline_mae
    assert estimates.actual_hours.corr(estimates.predicted_hours) >= 0.05


def test_site_forecast_is_no_worse_than_previous_week_baseline(spark, large_fleet):
    keys = ["site", "week_start"]
    result = to_pandas(JOBS["site_failure_forecast"](spark, large_fleet)).sort_values(
        keys
    )
    expected = query(
        large_fleet,
        """SELECT site, week_start,
            count(DISTINCT device_id)
                FILTER (observed_from <= week_start AND week_start < observed_to) AS n_devices,
            count(*) FILTER (ts >= week_start AND ts < week_start + 7) AS actual,
            count(*) FILTER (ts >= week_start - 7 AND ts < week_start) AS previous
        FROM (SELECT *, DATE '2024-02-05' + unnest([0, 7, 14]) AS week_start FROM inventory)
        LEFT JOIN distinct_failures USING (device_id) GROUP BY ALL""",
    ).sort_values(keys)
    count_cols = ["n_devices", "actual"]
    assert result[count_cols].values.tolist() == expected[count_cols].values.tolist()
    assert result.forecast.sum() == pytest.approx(result.actual.sum(), rel=0.3)
    baseline_mae = (expected.previous - expected.actual).abs().mean()
    assert (result.forecast - result.actual).abs().mean() <= baseline_mae


def test_site_forecast_ignores_rows_at_or_after_week_start(spark, fleet_dir, tmp_path):
    week_start = utc_datetime(2024, 2, 12)

    def run_forecast(data_dir):
        result_df = JOBS["site_failure_forecast"](spark, data_dir)
        return result_df.where(F.col("week_start") <= week_start.date()).drop("actual")

    truncated_forecast_df = run_forecast(
        write_truncated_fleet(tmp_path, week_start, "failures", "memory_errors")
    )
    assert_rows(
        truncated_forecast_df, collect_sorted_rows(run_forecast(fleet_dir("awkward")))
    )


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, large_fleet, folder
):
    streamed_df = JOBS["stream_model_scoring"](
        spark, large_fleet, output_dir=folder.path
    )
    expected_features = query(
        large_fleet,
        """SELECT device_id, ts::DATE + to_days(age) AS t, count(*) FILTER (age = 1), count(*)
        FROM (SELECT *, unnest([1, 2, 3]) AS age FROM on_time_errors)
        WHERE t >= '2024-02-08' GROUP BY device_id, t""",
    )
    expected_features["t"] = expected_features.t.dt.tz_localize("UTC")
    assert_rows(streamed_df.drop("score"), expected_features.itertuples(index=False))
    model = PipelineModel.load((folder / "model").path)
    assert collect_sorted_rows(
        score_samples(model, streamed_df.drop("score"))
    ) == collect_sorted_rows(streamed_df)

    scores, tickets = to_pandas(streamed_df), query(
        large_fleet, "SELECT device_id, ts FROM tickets"
    )
    pairs = scores.reset_index().merge(tickets, on="device_id")
    hours_to_failure = (
        pairs.ts.dt.tz_localize("UTC") - pairs.t
    ).dt.total_seconds() / 3600
    is_positive = scores.index.isin(
        pairs["index"][hours_to_failure.between(1, 169, inclusive="left")]
    )
    assert scores.score[is_positive].mean() >= 1.2 * scores.score[~is_positive].mean()
