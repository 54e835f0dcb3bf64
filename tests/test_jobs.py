"""Tests for every job against its reference SQL and on an empty fleet."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from faultcast.plans.catalog import JOBS, load_reference_sql
from tests.support import assert_rows, assert_same_table, run_sql

REFERENCE_SQL = load_reference_sql()


@pytest.fixture(scope="module")
def runs(request, spark, fleet_dir):
    """Run the selected tests' jobs concurrently to use all cores; yield futures by (name, fleet)."""

    def run_job(name, fleet):
        return JOBS[name](spark, fleet_dir(fleet)).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["fleet"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("fleet", ["sf0.01", "awkward", "empty"])
def test_job_matches_reference_sql(runs, fleet_dir, name, fleet):
    assert_same_table(
        runs[name, fleet].result(), run_sql(fleet_dir(fleet), REFERENCE_SQL[name])
    )


@pytest.mark.parametrize(
    "name, fleet", [(name, "empty") for name in JOBS if name not in REFERENCE_SQL]
)
def test_job_without_reference_sql_has_expected_row_count_on_empty_input(
    runs, name, fleet
):
    expected_row_counts = {
        "cox_hazard_ratios": 3,
        "f1_confidence_interval": 3,
        "feature_importance": 5,
        "logistic_failure_odds": 4,
        "walk_forward_tuning": 6,
    }
    assert len(runs[name, fleet].result()) == expected_row_counts.get(name, 0)


def test_event_table_backtest_returns_expected_confusion_matrix(spark, fleet_dir):
    report = JOBS["event_table_backtest"](spark, fleet_dir("sf0.001"))
    assert_rows(
        report.select("model", "tp", "fp", "fn", "tn"),
        [
            ("BUILDING", 0, 26, 0, 74),
            ("FURNITURE", 0, 4, 14, 42),
            ("HOUSEHOLD", 0, 3, 0, 57),
            ("MACHINERY", 5, 5, 16, 54),
        ],
    )
