"""Incremental runs match a single full run, regardless of how the input feed is split."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faultcast.functions.clock import week_start
from faultcast.plans.catalog import JOBS, load_reference_sql
from faultcast.sources import stores
from faultcast.sources.intake import IncrementalReader
from faultcast.sources.schemas import TABLES
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import assert_same_table, at, make_feed_df, run_sql, write_fleet

FEEDS = {
    "upsert_daily_error_counts": ["memory_errors"],
    "merge_into_day_store": ["controller_events"],
    "approx_rolling_error_devices": ["memory_errors"],
    "archive_old_errors": ["memory_errors"],
    "module_service_history": ["memory_errors", "repairs"],
}
WEDNESDAY = at(37, hours=6)
# Input filters for the first and second runs, as predicates on row index and arrival time.
SPLIT_SCENARIOS = {
    "mid-week": (lambda i, ts: ts < WEDNESDAY, lambda i, ts: True),
    "later rows first": (lambda i, ts: ts >= WEDNESDAY, lambda i, ts: True),
    "only new rows": (lambda i, ts: ts < WEDNESDAY, lambda i, ts: ts >= WEDNESDAY),
    "stragglers everywhere": (lambda i, ts: i % 3 > 0, lambda i, ts: True),
}


def write_filtered_fleet(folder, feeds, predicate):
    """Write the edge-case fleet, filtering ``feeds`` to three arrival weeks, then ``predicate``."""
    tables = generate_edge_case_tables()
    for name in feeds:
        rows = [
            row
            for row in tables[name]
            if (row["received_at"] - at()).days // 7 in (1, 5, 9)
        ]
        tables[name] = [
            row for i, row in enumerate(rows) if predicate(i, row["received_at"])
        ]
    return write_fleet(folder, **tables)


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def run_three_times(spark, folder, name, cut):
    """Run a job incrementally twice, then rerun it on the same input.

    Return the final result, the expected full-run result, and whether the rerun left the
    Parquet files unchanged.
    """
    output_dir = str(folder / "output")
    for run_index, predicate in enumerate(SPLIT_SCENARIOS[cut]):
        data_dir = write_filtered_fleet(folder / str(run_index), FEEDS[name], predicate)
        JOBS[name](spark, data_dir, output_dir=output_dir)
    mtimes_before = get_parquet_mtimes(output_dir)
    result = JOBS[name](spark, data_dir, output_dir=output_dir).toArrow()

    full_data_dir = write_filtered_fleet(
        folder / "whole", FEEDS[name], lambda i, ts: True
    )
    sql = load_reference_sql().get(name)
    expected = (
        run_sql(full_data_dir, sql)
        if sql
        else JOBS[name](spark, full_data_dir).toArrow()
    )
    return result, expected, get_parquet_mtimes(output_dir) == mtimes_before


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    """Run the selected cases concurrently to use all cores; yield futures keyed by (name, cut)."""
    tests = (test for test in request.session.items if "reruns" in test.fixturenames)
    cases = [
        (test.callspec.params["name"], test.callspec.params["cut"]) for test in tests
    ]
    pool = ThreadPoolExecutor(7)
    yield {
        case: pool.submit(
            run_three_times, spark, tmp_path_factory.mktemp("runs"), *case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("cut", SPLIT_SCENARIOS)
@pytest.mark.parametrize("name", FEEDS)
def test_incremental_runs_match_full_run_and_are_idempotent(reruns, name, cut):
    result, expected, unchanged = reruns[name, cut].result()
    assert_same_table(result, expected)
    assert unchanged


@pytest.mark.parametrize("keep_copies", [False, True])
def test_incremental_reader_returns_each_appended_row_once(spark, folder, keep_copies):
    def append_and_read(*days):
        rows = [{"event_id": day, "received_at": at(day)} for day in days]
        make_feed_df(spark, "log_lines", *rows).write.mode("append").parquet(
            (folder / "feed").path
        )
        lines_df = spark.read.schema(TABLES["log_lines"]).parquet(
            (folder / "feed").path
        )
        reader = IncrementalReader(
            folder / "intake", [lines_df], ["event_id"], keep_copies
        )
        event_ids = F.sort_array(F.collect_list("event_id"))
        return [
            df.agg(event_ids).first()[0]
            for _, df in reader.batches(week_start("received_at"))
        ]

    assert append_and_read(1, 3, 8) == [[1, 3], [8]]
    assert append_and_read(2, 3, 9) == [[2, 3] if keep_copies else [2], [9]]
    assert append_and_read() == []


@pytest.mark.parametrize("writes", [2, 3])
def test_archiving_resumes_after_interruption_in_either_store(
    spark, tmp_path, monkeypatch, writes
):
    name = "archive_old_errors"
    original_replace = stores.replace_partitions
    calls = []
    data_dir = write_filtered_fleet(tmp_path / "fleet", FEEDS[name], lambda i, ts: True)

    def replace_then_interrupt(*args):
        original_replace(*args)
        calls.append(args)
        if len(calls) > writes:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "replace_partitions", replace_then_interrupt)
        JOBS[name](spark, data_dir, output_dir=str(tmp_path / "output"))
    resumed_df = JOBS[name](spark, data_dir, output_dir=str(tmp_path / "output"))
    assert_same_table(resumed_df, run_sql(data_dir, load_reference_sql()[name]))
