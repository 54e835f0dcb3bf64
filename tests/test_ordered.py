"""Block-partitioned scans match a single sorted pass over each group."""

from __future__ import annotations

import statistics

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultcast.functions.clock import HOUR, MINUTE
from faultcast.operators import ordered
from faultcast.operators.ordered import (
    MergeableAggregate,
    add_block_ids,
    add_asof_aggregates,
    compute_exact_stats,
    flag_event_within,
    add_running_aggregates,
)
from faultcast.plans.catalog import JOBS, load_reference_sql
from tests.support import assert_rows, assert_same_table, at, run_sql

keys = st.sampled_from([None, 1, 2])
instants = st.builds(
    lambda step, micros: at(minutes=20 * step, microseconds=micros),
    st.integers(-12, 12),
    st.integers(-1, 1),
)


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 2)


def test_hot_key_is_split_and_low_volume_key_stays_in_one_block(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 1000)
    df = spark.range(50_000).select(
        (F.col("id") % 100 == 0).alias("quiet"), (F.col("id") / 50_000).alias("hours")
    )
    sizes_df = (
        add_block_ids(df, ["quiet"], F.col("hours"), "block")
        .groupBy("quiet", "block")
        .count()
    )
    assert sizes_df.filter("quiet").count() == 1
    assert sizes_df.agg(F.max("count")).first()[0] < 1200


@pytest.mark.parametrize("partitions", [2, 4, 16])
def test_blocks_are_balanced_regardless_of_input_partitioning(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 1000)
    df = spark.range(0, 50_000, numPartitions=partitions).withColumn("device", F.lit(1))
    sizes_df = (
        add_block_ids(df, ["device"], F.col("id") / 50_000, "block")
        .groupBy("block")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 1100


@pytest.mark.parametrize(
    "seconds",
    ["id / 200000 * 120", "id div 10 % 600 * 6"],
    ids=["two minutes", "whole seconds"],
)
def test_splits_bursts_with_short_duration_or_tied_timestamps(
    spark, monkeypatch, seconds
):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 2000)
    df = spark.range(200_000).selectExpr(
        "id % 10 AS device", f"({seconds}) / 3600 AS hours"
    )
    blocks_df = add_block_ids(df, ["device"], F.col("hours") + 473_000, "block")
    assert (
        blocks_df.groupBy("device", "block").count().agg(F.max("count")).first()[0]
        <= 4000
    )


@pytest.mark.parametrize(
    "name",
    [
        "interarrival_stats",
        "error_storms",
        "fault_mode_escalation",
        "failure_precursors",
        "inspection_budget_yield",
    ],
)
def test_results_are_independent_of_block_size(spark, fleet_dir, name):
    data_dir = fleet_dir("awkward")
    assert_same_table(
        JOBS[name](spark, data_dir), run_sql(data_dir, load_reference_sql()[name])
    )


@given(st.sets(st.tuples(keys, st.integers(-40, 40)), min_size=30))
def test_running_aggregates(spark, rows):
    result_df = add_running_aggregates(
        spark.createDataFrame(list(rows), "key int, x bigint"),
        ["key"],
        ["x"],
        F.col("x") / 20,
        before={"sum_before": MergeableAggregate(F.sum, "x")},
        after={"next": MergeableAggregate(F.min, "x")},
        overall={"size": MergeableAggregate(F.sum, F.lit(1))},
    )
    expected = []
    for key, x in rows:
        group = [value for row_key, value in rows if row_key == key]
        before = [y for y in group if y < x]
        after = [y for y in group if y > x]
        expected.append(
            (
                key,
                x,
                sum(before) if before else None,
                min(after, default=None),
                len(group),
            )
        )
    assert_rows(result_df, expected)


@given(*[st.lists(st.tuples(keys, instants), min_size=30)] * 2)
def test_asof_aggregates(spark, probes, events):
    result_df = add_asof_aggregates(
        spark.createDataFrame(probes, "key int, t timestamp"),
        spark.createDataFrame(events, "key int, ts timestamp"),
        ["key"],
        before={"seen": MergeableAggregate(F.sum, F.lit(1))},
        onward={"next": MergeableAggregate(F.min, "ts")},
    )
    expected = []
    for key, t in probes:
        event_times = [ts for event_key, ts in events if event_key == key]
        next_ts = min((ts for ts in event_times if ts >= t), default=None)
        expected.append((key, t, sum(ts < t for ts in event_times) or None, next_ts))
    assert_rows(result_df, expected)


@given(
    st.lists(st.tuples(st.integers(1, 3), instants), min_size=40),
    st.lists(st.tuples(keys, instants), min_size=8, max_size=15),
    st.sampled_from([20 * MINUTE, HOUR, 100 * MINUTE]),
)
def test_flag_event_within(spark, rows, events, window):
    result_df = flag_event_within(
        spark.createDataFrame(rows, "key int, t timestamp"),
        spark.createDataFrame(events, "key int, ts timestamp"),
        ["key"],
        F.col("t"),
        window,
        "found",
    )
    assert_rows(
        result_df,
        [
            (key, t, any(k == key and t <= ts < t + window for k, ts in events))
            for key, t in rows
        ],
    )


values = st.one_of(
    st.floats(-1e6, 1e6), st.floats(55, 55.1), st.sampled_from([0.0, 55.0])
)


@given(st.lists(st.tuples(keys, values, st.integers(0, 3)), min_size=30))
def test_compute_exact_stats(spark, rows):
    rows = [*rows, (8, 1.0, 0), (9, 1.0, 1), (9, 50.0, 0), (9, 1000.0, 1)]
    df = spark.createDataFrame(rows, "key int, value double, weight int")
    expected = []
    for key in {row[0] for row in rows}:
        group = [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        stat_fns = (
            min,
            statistics.fmean,
            max,
            statistics.median,
            statistics.median_low,
        )
        expected.append(
            (
                key,
                len(group),
                *(stat_fn(group) if group else None for stat_fn in stat_fns),
            )
        )
    assert_rows(compute_exact_stats(df, ["key"], "value", weight="weight"), expected)
