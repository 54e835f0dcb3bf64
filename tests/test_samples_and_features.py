"""Tests for grids, labels and features: hand-computed boundary cases and non-default settings."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, HOUR, MINUTE
from faultcast.operators import features, samples
from faultcast.operators.samples import Grid, LabelRange
from faultcast.operators.trailing import (
    count_trailing_distinct,
    compute_trailing_value_stats,
)
from faultcast.plans.catalog import JOBS
from faultcast.sources.fleet import Fleet
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    collect_sorted_rows,
    write_fleet,
)


def make_inventory_df(spark, *periods):
    rows = [(device_id, *period) for device_id, period in enumerate(periods, start=1)]
    return spark.createDataFrame(
        rows, "device_id bigint, observed_from timestamp, observed_to timestamp"
    )


def make_timeline_df(spark, rows, time_col="ts"):
    return spark.createDataFrame(rows, f"device_id bigint, {time_col} timestamp")


def test_grid_skips_short_reversed_and_unbounded_observation_periods(spark):
    periods = [
        (at(0, microseconds=1), at(6)),
        (at(0), at(2)),
        (at(9), at(0)),
        (None, at(9)),
        (at(0), None),
    ]
    grid_df = samples.build_sample_grid(make_inventory_df(spark, *periods))
    assert_rows(grid_df.select("device_id", "t"), [(1, at(4)), (1, at(5))])


def test_trailing_window_is_half_open_and_count_defaults_to_zero(spark):
    grid_df = make_timeline_df(spark, [(1, at(9)), (2, at(9))], "t").withColumnRenamed(
        "device_id", "host"
    )
    errors_df = make_timeline_df(
        spark, [(1, at(6, microseconds=-1)), (1, at(6)), (1, at(9))]
    ).toDF("host", "seen")
    counts_df = features.add_error_counts(
        grid_df, errors_df, [3 * DAY], key="host", time="seen"
    )
    assert counts_df.columns == ["host", "t", "errors_3d"]
    assert_rows(counts_df, [(1, at(9), 1), (2, at(9), 0)])


def test_window_must_be_multiple_of_step(spark):
    with pytest.raises(ValueError, match="multiple"):
        features.add_error_counts(
            make_timeline_df(spark, [], "t"), make_timeline_df(spark, []), [36 * HOUR]
        )


@pytest.mark.parametrize(
    "tolerance, expected",
    [(12 * HOUR, (8, 43200.0)), (12 * HOUR - MINUTE, (None, None))],
)
def test_last_event_is_strictly_before_t_and_breaks_ties_by_highest_id(
    spark, tolerance, expected
):
    event_times = {7: at(8.5), 8: at(8.5), 9: at(9)}
    errors_df = spark.createDataFrame(
        [(1, ts, event_id) for event_id, ts in event_times.items()],
        ["device_id", "ts", "event_id"],
    )
    grid_df = make_timeline_df(spark, [(1, at(9))], "t")
    latest_df = features.add_last_event(
        grid_df, errors_df, tolerance, columns=["event_id"]
    )
    assert_rows(latest_df.select("last_event_id", "age_s"), [expected])


def test_label_range_starts_after_lead_time_and_censored_labels_are_null(spark):
    failure_times = [at(9, minutes=59), at(9, hours=1), at(16, hours=1), at(24)]
    grid_df = samples.build_sample_grid(
        make_inventory_df(spark, *[(at(0), at(30))] * 4)
    )
    labelled_df = samples.label_grid(
        grid_df, make_timeline_df(spark, list(enumerate(failure_times, start=1)))
    )
    labels = {
        (device, t): label
        for device, t, label in collect_sorted_rows(
            labelled_df.select("device_id", "t", "label")
        )
    }
    assert [labels[device, at(9)] for device in (1, 2, 3)] == [0, 1, 0]
    assert (labels[4, at(22)], labels[4, at(23)]) == (1, None)


def test_grid_labels_match_score_labels_on_custom_grid(spark, fleet_dir):
    fleet = Fleet(spark, fleet_dir("awkward"))
    label_range = LabelRange(lead=6 * HOUR, horizon=31 * HOUR)
    grid_labels_df = samples.build_labelled_grid(
        fleet.devices(), fleet.tickets(), Grid(6 * HOUR, HOUR), label_range
    )
    sample_times_df = grid_labels_df.select("device_id", "t")
    score_labels_df = samples.label_scores(
        sample_times_df, fleet.devices(), fleet.tickets(), label_range
    )
    assert_same_table(
        *(
            df.select("device_id", "t", "label")
            for df in (grid_labels_df, score_labels_df)
        )
    )


def test_split_purges_samples_whose_label_range_crosses_cutoff(spark):
    grid_df = make_timeline_df(spark, [(1, at(9)), (1, at(10)), (1, at(17))], "t")
    split_df = samples.temporal_split(grid_df, at(17)).drop("device_id")
    assert_rows(split_df, [(at(9), "train"), (at(10), "purged"), (at(17), "test")])


def test_downsampling_preserves_total_weight_and_drops_null_labels(spark):
    label = F.when(F.col("id") < 100, 1).when(F.col("id") < 20_100, 0)
    df = spark.range(21_000).select(
        F.col("id").alias("device_id"), F.lit(at()).alias("t"), label.alias("label")
    )
    weights = dict(
        samples.downsample_negatives(df, 0.25, 1)
        .groupBy("label")
        .sum("weight")
        .collect()
    )
    assert weights == {1: 100, 0: pytest.approx(20_000, rel=0.05)}


@pytest.mark.parametrize("offset", [0, 10**12])
def test_anomaly_threshold_is_inclusive(spark, offset):
    # The history has mean 1 and standard deviation 1, so the threshold is 4.
    series = {
        1: [0, 0, 0, 1, 2, 2, 2, 4],
        2: [0, 0, 0, 1, 2, 2, 2, 3],
        3: [5] * 7 + [99],
    }
    rows = [
        (device, at(day), n + offset)
        for device, counts in series.items()
        for day, n in enumerate(counts)
    ]
    flagged_df = features.flag_rate_anomalies(
        spark.createDataFrame(rows, ["device_id", "t", "n"]), "n", 7, 3
    )
    evaluated_df = flagged_df.dropna(subset="history_mean").select(
        "device_id", "history_sd", "is_anomaly"
    )
    assert_rows(evaluated_df, [(1, 1.0, True), (2, 1.0, False), (3, 0.0, None)])


@given(
    st.lists(st.tuples(st.integers(-200, 200), st.integers(0, 5)), min_size=20),
    st.sampled_from([1, 7, 64, 150]),
)
def test_trailing_value_stats_and_distinct_counts_across_window_sizes(
    spark, events, window_hours
):
    events_df = spark.createDataFrame(
        [(1, at(hours=hour), x) for hour, x in events], ["device_id", "ts", "x"]
    )
    counts_by_time = {
        t: Counter(x for hour, x in events if t - window_hours <= hour < t)
        for t in range(-200, 360)
    }
    expected = [
        (1, at(hours=t), c.total(), len(c), max(c.values()))
        for t, c in counts_by_time.items()
        if c
    ]
    assert_rows(
        compute_trailing_value_stats(
            events_df, ["device_id"], ["x"], window_hours * HOUR, step=HOUR
        ),
        expected,
    )
    distinct_counts_df = count_trailing_distinct(
        events_df, {"n": ["x"]}, window_hours * HOUR, step=HOUR
    )
    assert_rows(
        distinct_counts_df,
        [(device, t, n_values) for device, t, _, n_values, _ in expected],
    )


@pytest.fixture(scope="module")
def fleet_until_day_30(tmp_path_factory):
    tables = generate_edge_case_tables()
    for name in ("memory_errors", "telemetry"):
        tables[name] = [row for row in tables[name] if row["ts"] and row["ts"] < at(30)]
    return write_fleet(tmp_path_factory.mktemp("past"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "trailing_features",
        "last_event_asof",
        "spatial_features",
        "telemetry_features",
        "decayed_error_load",
    ],
)
def test_features_are_point_in_time_correct(spark, fleet_dir, fleet_until_day_30, name):
    data_dirs = (fleet_dir("awkward"), fleet_until_day_30)
    assert_same_table(
        *(
            JOBS[name](spark, data_dir).filter(F.col("t") <= at(30))
            for data_dir in data_dirs
        )
    )
