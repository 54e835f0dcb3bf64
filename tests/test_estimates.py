"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultcast.operators.sketches import find_heavy_hitters
from faultcast.plans.catalog import JOBS
from faultcast.sources.schemas import CELL_KEYS
from tests.support import query, to_pandas

parametrize_fleets = pytest.mark.parametrize("fleet", ["sf0.1", "awkward"])

ADDRESSED_ROWS = "(SELECT * FROM error_rows WHERE COLUMNS(*) IS NOT NULL)"


def join_with_expected(result, expected, join_keys):
    joined = to_pandas(result).merge(
        expected, on=join_keys, how="outer", indicator=True
    )
    assert (joined["_merge"] == "both").all()
    return joined


def assert_close_counts(estimates, expected):
    assert ((estimates - expected).abs() <= np.maximum(2, 0.05 * expected)).all()


@parametrize_fleets
def test_distinct_cells_and_devices(spark, fleet_dir, fleet):
    expected = query(
        fleet_dir(fleet),
        f"""SELECT model, date_trunc('week', ts)::DATE AS week_start, count(*) AS n_rows,
            count(DISTINCT ({", ".join(CELL_KEYS)})) AS cells, count(DISTINCT device_id) AS devices
        FROM {ADDRESSED_ROWS} LEFT JOIN inventory USING (device_id) GROUP BY ALL""",
    )
    result = JOBS["approx_distinct_cells"](spark, fleet_dir(fleet))
    joined = join_with_expected(result, expected, ["model", "week_start", "n_rows"])
    assert_close_counts(joined.approx_cells, joined.cells)
    assert_close_counts(joined.approx_devices, joined.devices)


@parametrize_fleets
def test_rolling_devices(spark, fleet_dir, fleet):
    rolling_counts_sql = ", ".join(
        f"""(SELECT count(DISTINCT device_id) FROM seen o WHERE o.site IS NOT DISTINCT FROM s.site
            AND o.day > s.day - {days} AND o.day <= s.day) AS devices_{days}d"""
        for days in (1, 7, 30)
    )
    expected = query(
        fleet_dir(fleet),
        f"""WITH seen AS (
            SELECT site, ts::DATE AS day, device_id, count(*) AS n
            FROM error_rows LEFT JOIN inventory USING (device_id)
            WHERE device_id NOTNULL AND ts NOTNULL GROUP BY ALL)
        SELECT site, day, sum(n)::BIGINT AS n_rows, {rolling_counts_sql} FROM seen s GROUP BY site, day""",
    )
    result = JOBS["approx_rolling_error_devices"](spark, fleet_dir(fleet))
    joined = join_with_expected(result, expected, ["site", "day", "n_rows"])
    for days in (1, 7, 30):
        assert_close_counts(
            joined[f"approx_devices_{days}d"], joined[f"devices_{days}d"]
        )


@parametrize_fleets
def test_value_quantiles(spark, fleet_dir, fleet):
    expected = query(
        fleet_dir(fleet),
        """SELECT model, kind, count(*) AS n_values, min(value) AS min_value,
            max(value) AS max_value, list(value) AS readings
        FROM (SELECT DISTINCT * FROM telemetry_rows) LEFT JOIN inventory USING (device_id)
        WHERE kind NOTNULL AND isfinite(value) GROUP BY ALL""",
    )
    result = JOBS["approx_value_quantiles"](spark, fleet_dir(fleet))
    for group in join_with_expected(
        result, expected, list(expected.columns[:-1])
    ).itertuples():
        for quantile, estimate in (
            (0.5, group.p50),
            (0.95, group.p95),
            (0.99, group.p99),
        ):
            assert estimate in group.readings
            assert (group.readings < estimate).mean() <= quantile + 0.005
            assert (group.readings <= estimate).mean() >= quantile - 0.005


@parametrize_fleets
def test_heavy_hitter_cells(spark, fleet_dir, fleet):
    expected = query(
        fleet_dir(fleet),
        f"SELECT {', '.join(CELL_KEYS)}, count(*) AS n FROM {ADDRESSED_ROWS} GROUP BY ALL",
    )
    total = expected.n.sum()
    reported = to_pandas(JOBS["approx_heavy_cells"](spark, fleet_dir(fleet))).merge(
        expected, how="left"
    )
    assert (reported.total_rows == total).all() and (reported.n >= total / 2000).all()
    assert (reported.n >= total / 1000).sum() == (expected.n >= total / 1000).sum() > 0
    assert ((reported.approx_rows - reported.n).abs() <= total / 2000).all()


@pytest.mark.parametrize("partitions", [1, 300])
def test_heavy_hitters_are_not_evicted_by_later_rare_keys(spark, partitions):
    key = (
        F.when(F.col("id") < 1000, -1)
        .when(F.col("id") < 1499, -2)
        .otherwise(F.col("id"))
    )
    keys_df = spark.range(0, 100_000, numPartitions=partitions).select(key.alias("key"))
    (row,) = find_heavy_hitters(keys_df, ["key"], share=0.01).collect()
    assert (row.key, row.total_rows) == (-1, 100_000) and abs(
        row.approx_rows - 1000
    ) <= 250
