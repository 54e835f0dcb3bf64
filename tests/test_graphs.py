"""Tests for fault regions and nearest neighbours against brute-force searches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from faultcast.functions.clock import DAY, WEEK
from faultcast.operators.memory import fault_regions
from faultcast.operators.neighbours import find_nearest_neighbours
from faultcast.operators.postmortem import build_failure_profiles
from faultcast.plans.catalog import JOBS
from faultcast.sources.fleet import Fleet
from faultcast.sources.schemas import BANK_KEYS, CELL_KEYS
from tests.support import assert_rows, query, to_pandas


def flood_fill_regions(data_dir):
    cells = query(
        data_dir,
        f"SELECT {', '.join(CELL_KEYS)}, count(*) AS n FROM addressed_errors GROUP BY ALL",
    )
    for bank, group in cells.groupby(list(BANK_KEYS)):
        unvisited = list(zip(group.row_id, group.col_id, group.n))
        while unvisited:
            rows, cols, region = {unvisited[0][0]}, set(), []
            while frontier := [
                cell for cell in unvisited if cell[0] in rows or cell[1] in cols
            ]:
                unvisited = [
                    cell
                    for cell in unvisited
                    if cell[0] not in rows and cell[1] not in cols
                ]
                region += frontier
                rows, cols = {cell[0] for cell in region}, {cell[1] for cell in region}
            n_errors = sum(cell[2] for cell in region)
            yield (
                *bank,
                min(rows),
                min(cols),
                len(region),
                len(rows),
                len(cols),
                n_errors,
            )


@pytest.mark.parametrize("fleet", ["sf0.01", "awkward"])
def test_fault_regions(spark, fleet_dir, fleet):
    assert_rows(
        JOBS["fault_regions"](spark, fleet_dir(fleet)),
        flood_fill_regions(fleet_dir(fleet)),
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 250])
def test_long_cell_chain_is_one_region_even_when_split_across_tasks(
    spark, edges_per_task
):
    columns = random.Random(0).sample(range(5000), 501)
    chained_cells = [
        (2**62, 0, 0, row, columns[row + step]) for row in range(500) for step in (0, 1)
    ]
    isolated_cells = [(2**62, 0, 0, 900, 6000), (2**62 + 1, 0, 0, 0, columns[0])]
    errors = spark.createDataFrame(
        chained_cells + isolated_cells,
        "device_id bigint, dimm int, bank int, row_id int, col_id int",
    )
    assert_rows(
        fault_regions(errors, edges_per_task=edges_per_task),
        [
            (2**62, 0, 0, 0, min(columns), 1000, 500, 501, 1000),
            *((*cell, 1, 1, 1, 1) for cell in isolated_cells),
        ],
    )


def assert_neighbours_within_tolerance(
    neighbours, ids, owners, positions, k, tolerance, slack
):
    neighbours = {
        key: rows.sort_values("neighbour_rank")
        for key, rows in neighbours.groupby(neighbours.columns[0])
    }
    index_by_id = {key: index for index, key in enumerate(ids)}
    for key, owner, position in zip(ids, owners, positions):
        distances = np.linalg.norm(positions - position, axis=1)
        exact_distances = np.sort(distances[owners != owner])[:k]
        rows = neighbours.pop(key)
        indices = [index_by_id[neighbour_id] for neighbour_id in rows.iloc[:, 2]]
        assert rows.neighbour_rank.tolist() == list(range(1, len(exact_distances) + 1))
        assert len(set(indices)) == len(indices) and owner not in owners[indices]
        np.testing.assert_allclose(rows.distance, distances[indices], atol=1e-12)
        assert rows.distance.is_monotonic_increasing
        assert (rows.distance <= tolerance + (1 + slack) * exact_distances).all()
    assert not neighbours


@pytest.mark.parametrize("slack", [0.0, 0.2])
@pytest.mark.parametrize("fleet", ["sf0.1", "awkward"])
def test_similar_failures(spark, fleet_dir, fleet, slack):
    profiles = query(
        fleet_dir(fleet),
        """SELECT f.device_id, failure_id, count(*),
            count(*) FILTER (e.ts >= f.ts - INTERVAL 1 DAY),
            count(DISTINCT (dimm, bank, row_id)), count(DISTINCT (dimm, bank, col_id))
        FROM distinct_failures f JOIN addressed_errors e
            ON e.device_id = f.device_id AND e.ts >= f.ts - INTERVAL 7 DAY AND e.ts < f.ts
        GROUP BY ALL""",
    )
    tables = Fleet(spark, fleet_dir(fleet))
    actual_profiles = build_failure_profiles(
        tables.failures(), tables.addressed_errors(keep_copies=True), WEEK, DAY
    )
    assert_rows(actual_profiles.drop("ts"), profiles.itertuples(index=False))

    neighbours = to_pandas(
        JOBS["similar_failures"](spark, fleet_dir(fleet), slack=slack)
    )
    positions = np.log1p(profiles.iloc[:, 2:].to_numpy())
    assert_neighbours_within_tolerance(
        neighbours,
        profiles.failure_id,
        profiles.device_id.to_numpy(),
        positions,
        3,
        0.05,
        slack,
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_finds_neighbours_from_other_owners_under_skew(spark, max_broadcast_rows):
    positions = np.concatenate([np.zeros((200, 2)), [[0.0, 0.01], [9.0, 9.0]]])
    owners = np.array([1] * 200 + [2, 3])
    points = spark.createDataFrame(
        [
            (key, owner, *xy)
            for key, (owner, xy) in enumerate(zip(owners.tolist(), positions.tolist()))
        ],
        ["key", "owner", "x", "y"],
    )
    options = {"tolerance": 0.5, "slack": 0.0, "max_broadcast_rows": max_broadcast_rows}
    neighbours = to_pandas(
        find_nearest_neighbours(points, "key", "owner", ["x", "y"], 3, **options)
    )
    assert_neighbours_within_tolerance(
        neighbours, range(202), owners, positions, 3, 0.5, 0.0
    )
