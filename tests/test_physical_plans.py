"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from faultcast.models import inputs
from faultcast.operators import feeds, relational, reliability, samples
from faultcast.plans.catalog import JOBS
from faultcast.sources.fleet import Fleet
from tests.support import assert_same_table, at


def executed_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def test_rule_backtest_prunes_columns_and_avoids_expensive_operators(
    spark, fleet_dir, capsys
):
    plan = executed_plan(
        JOBS["rule_backtest_by_model"](spark, fleet_dir("sf0.001")), capsys
    )
    assert "ReadSchema: struct<event_id:bigint,device_id:bigint,ts:timestamp>" in plan
    assert not re.search(
        "Python|Pandas|Arrow|Window|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_date_filter_is_pushed_down_through_deduplication(spark, fleet_dir, capsys):
    plan = executed_plan(JOBS["fault_modes"](spark, fleet_dir("sf0.001")), capsys)
    assert re.search(r"PushedFilters: .*LessThan\(ts,", plan)


def test_compacted_tables_skip_deduplication_and_produce_same_report(
    spark, fleet_dir, folder, capsys
):
    JOBS["compact_feeds"](spark, fleet_dir("awkward"), output_dir=folder.path)
    report_df = JOBS["rule_backtest_by_model"](spark, folder.path)
    assert "event_id" not in executed_plan(report_df, capsys)
    assert_same_table(
        report_df, JOBS["rule_backtest_by_model"](spark, fleet_dir("awkward"))
    )


@pytest.mark.parametrize(
    "limit, strategy", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = session.range(100).join(
        relational.prepare_lookup_table(session.range(10)), "id"
    )
    assert strategy in executed_plan(joined_df, capsys)


def test_filtered_grid_and_labels_are_not_broadcast(spark, fleet_dir, capsys):
    fleet = Fleet(spark, fleet_dir("awkward"))
    labelled_df = samples.build_labelled_grid(fleet.devices(), fleet.tickets())
    filtered_df = inputs.add_volume_features(labelled_df, fleet.errors()).where(
        "errors_3d > 0"
    )
    assert "Broadcast" not in executed_plan(filtered_df, capsys)


def test_top_k_applies_partial_limits_before_shuffle(spark, fleet_dir, capsys):
    plan = executed_plan(JOBS["top_risk"](spark, fleet_dir("sf0.001")), capsys)
    assert (
        re.search(r"dense_rank\(.*, 10, Partial", plan)
        and "row_number(), 10, Partial" in plan
    )


@pytest.mark.parametrize(
    "report",
    [
        lambda events_df, devices_df: feeds.join_inventory(events_df, devices_df),
        lambda events_df, devices_df: reliability.compute_monthly_error_rates(
            devices_df, events_df, "model"
        ),
        lambda events_df, devices_df: reliability.compute_failure_rates(
            devices_df, events_df, ["model"]
        ),
        lambda events_df, devices_df: reliability.compute_lifetimes(
            devices_df, events_df
        ),
    ],
)
def test_uses_skew_join_when_inventory_is_too_large_to_broadcast(spark, capsys, report):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    events_df = session.range(0, 50_000, numPartitions=4).select(
        F.when(F.col("id") < 100, F.col("id")).otherwise(0).alias("device_id"),
        F.timestamp_seconds(F.col("id") + at().timestamp()).alias("ts"),
    )
    device_cols = {
        "model": F.lit("A"),
        "observed_from": F.lit(at()),
        "observed_to": F.lit(at(9)),
    }
    devices_df = session.range(100).toDF("device_id").withColumns(device_cols)
    assert "skew=true" in executed_plan(report(events_df, devices_df), capsys)
