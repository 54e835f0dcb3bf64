"""Tests for stored tables: idempotent reruns, batch replay and crash recovery."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from faultcast.operators import upserts
from faultcast.plans.catalog import JOBS
from faultcast.sources import schemas, stores
from faultcast.sources.adapters import conform_to_schema
from faultcast.sources.stores import IncrementalTable, LayeredTable, write_by_day
from faultcast.sources.workspace import resolve_output_location, shared_root
from tests.support import assert_rows, at, make_feed_df, collect_sorted_rows


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def list_partition_files(folder, day):
    return sorted(Path(folder.path).glob(f"day={at(day).date()}/*.parquet"))


def events(spark, *rows):
    return spark.createDataFrame(rows, "event_id bigint, ts timestamp")


def build_daily_error_counts(spark, *days):
    rows = [{"device_id": 1, "ts": at(day), "received_at": at(9)} for day in days]
    return upserts.count_daily_errors(make_feed_df(spark, "memory_errors", *rows))


def test_rerun_overwrites_only_affected_partitions(spark, folder):
    write_by_day(events(spark, (1, at(1, microseconds=-1)), (2, at(1))), folder.path)
    original_files = list_partition_files(folder, 0)
    stored_df = write_by_day(events(spark, (3, at(1.5))), folder.path)
    assert_rows(
        stored_df.select("event_id", "day"), [(1, at(0).date()), (3, at(1).date())]
    )
    assert original_files and list_partition_files(folder, 0) == original_files


def test_upsert_removes_moved_event_even_if_old_partition_becomes_empty(spark, folder):
    rows = [(n, at(n), at(n).date(), at(n).date()) for n in (5, 6, 7)]
    initial_df = spark.createDataFrame(rows, ["event_id", "ts", "first_day", "day"])
    table = IncrementalTable(folder, initial_df.schema, "day")
    table.load(initial_df)
    original_files = list_partition_files(folder, 6) + list_partition_files(folder, 7)

    batch_df = events(
        spark, (5, at(3)), (5, at(2)), (6, at(6)), (7, at(8)), (8, at(2)), (9, None)
    )
    for batch_name in ("first", "first", "sent again"):
        upserts.upsert_events(table, batch_name, batch_df)
        stored_df = spark.read.parquet(folder.path).select(
            "event_id", F.dayofmonth("day") - 1
        )
        assert_rows(stored_df, [(5, 2), (6, 6), (7, 7), (8, 2)])
    assert (
        list_partition_files(folder, 6) + list_partition_files(folder, 7)
        == original_files
    )


@pytest.mark.parametrize("days_written", [0, 1, 2])
def test_batch_is_applied_exactly_once_after_crash_during_write(
    spark, folder, monkeypatch, days_written
):
    table = IncrementalTable(folder, build_daily_error_counts(spark).schema, "day")
    upserts.upsert_daily_counts(
        table, "first", build_daily_error_counts(spark, 0, 1, 2)
    )
    original_replace_partitions = stores.replace_partitions

    def crash_during_write(df, *args):
        original_replace_partitions(
            df.filter(F.col("day") < at(days_written).date()), *args
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(stores, "replace_partitions", crash_during_write)
        upserts.upsert_daily_counts(
            table, "second", build_daily_error_counts(spark, 0, 1)
        )
    for _ in range(2):
        upserts.upsert_daily_counts(
            table, "second", build_daily_error_counts(spark, 0, 1)
        )
        assert_rows(
            table.read().select("first_ts", "n_errors"),
            [(at(0), 2), (at(1), 2), (at(2), 1)],
        )


def test_batch_restarts_after_crash_during_staging(spark, folder):
    table = IncrementalTable(folder, build_daily_error_counts(spark).schema, "day")
    with pytest.raises(SimulatedCrash):
        table.apply("first", MagicMock(side_effect=SimulatedCrash))
    upserts.upsert_daily_counts(table, "first", build_daily_error_counts(spark, 0))
    assert_rows(table.read().select("n_errors"), [(1,)])


def test_layered_table_writes_only_changed_keys_and_compacts_periodically(
    spark, folder
):
    def make_batch(n_keys):
        return spark.range(n_keys).withColumn("n", F.lit(1).cast("bigint"))

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = LayeredTable(folder, make_batch(0).schema, sum_by_id, fan_in=3)
    rows_written, layer_counts = [], []
    for batch_id, n_keys in enumerate([10_000, *[2] * 9]):
        for _ in range(2):
            table.add(f"batch-{batch_id}", make_batch(n_keys))
        rows_written.append(
            spark.read.parquet((folder / table.layers()[0]).path).count()
        )
        layer_counts.append(len(table.layers()))
    assert rows_written == [10_000, 2, 10_000, 2, 2, 2, 2, 2, 10_000, 2]
    assert layer_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows(table.read().groupBy("n").count(), [(10, 2), (1, 9_998)])


@pytest.mark.parametrize(
    "name",
    [
        "ingest_export_files",
        "consolidate_event_store",
        "rewrite_days",
        "merge_into_day_store",
        "build_training_set",
        "repair_watchlist",
        "stream_bucket_counts",
    ],
)
def test_rerun_into_same_output_dir_is_idempotent(spark, fleet_dir, folder, name):
    (folder / "notes.txt").touch()
    first_run, second_run = (
        collect_sorted_rows(
            JOBS[name](spark, fleet_dir("sf0.001"), output_dir=folder.path)
        )
        for _ in range(2)
    )
    assert first_run and first_run == second_run and (folder / "notes.txt").exists()


def test_unparsed_lines_are_written_to_side_output(spark, fleet_dir, folder):
    JOBS["raw_log_backtest"](spark, fleet_dir("awkward"), output_dir=folder.path)
    unparsed_df = JOBS["parse_log_lines"](spark, fleet_dir("awkward")).filter(
        ~F.col("parsed")
    )
    stored_df = spark.read.parquet((folder / "unparsed").path)
    assert_rows(
        stored_df.select("event_id"),
        collect_sorted_rows(unparsed_df.select("event_id")),
    )


def test_default_output_location_is_unique_and_under_shared_root(spark):
    first, second = (resolve_output_location(spark, None, "job").path for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)


def test_conform_to_schema_renames_casts_and_fills_missing_columns(spark):
    tickets_df = spark.createDataFrame([("7", at(), "x")], ["host", "ts", "extra"])
    assert_rows(
        conform_to_schema(tickets_df, schemas.FAILURES, device_id="host"),
        [(None, 7, at(), None)],
    )
    with pytest.raises(ValueError, match="machine"):
        conform_to_schema(tickets_df, schemas.FAILURES, machine="host")
