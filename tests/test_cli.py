"""Tests for the command-line interface."""

from __future__ import annotations

from fractions import Fraction

import pytest

from faultcast import cli
from faultcast.functions.clock import DAY, HOUR, utc_datetime
from faultcast.operators.samples import DAILY_GRID, Grid
from faultcast.plans.catalog import JOBS
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "default, text, expected",
    [
        (None, "/data/out", "/data/out"),
        (10, "3", 3),
        (True, "false", False),
        (Fraction(1, 10), "1/3", Fraction(1, 3)),
        ((DAY,), "6h,2d", (6 * HOUR, 2 * DAY)),
        (utc_datetime(2024, 2, 8), "2024-03-01", utc_datetime(2024, 3, 1)),
        (DAILY_GRID, "step=6h", Grid(step=6 * HOUR)),
        ({"errors_1d": 1}, "temp_max=80", {"temp_max": 80}),
    ],
)
def test_option_type_is_inferred_from_default(default, text, expected):
    assert cli.parse_option_value(default, text) == expected


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_invalid_value_reports_expected_format(capsys):
    with pytest.raises(SystemExit):
        cli.main(["error_bursts", "tables", "--gap", "soon"])
    assert "Durations look like" in capsys.readouterr().err


def test_options_are_passed_to_job(spark, fleet_dir, folder, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["error_bursts", fleet_dir("awkward"), "--gap", "2d", "--result", folder.path]
    )
    expected = JOBS["error_bursts"](spark, fleet_dir("awkward"), gap=2 * DAY)
    assert_same_table(spark.read.parquet(folder.path), expected)
