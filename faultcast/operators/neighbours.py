"""Approximate k-nearest-neighbour search for low-dimensional points, without a cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import sum_columns
from faultcast.operators.relational import (
    MAX_BROADCAST_ROWS,
    spread,
    top_k_per_group,
    union_all,
)
from faultcast.sources.workspace import materialize

_RADIUS_GROWTH_FACTOR = 3
_NUM_SALTS = 32


def find_nearest_neighbours(
    points: DataFrame,
    key: str,
    group_key: str,
    axes: Sequence[str],
    k: int,
    *,
    tolerance: float,
    slack: float,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours in other groups, or all if fewer.

    Returns ``key``, ``neighbour_rank``, ``neighbour`` and the true Euclidean ``distance``. Each
    distance is at most ``tolerance`` plus ``1 + slack`` times the exact k-NN distance at that rank.

    Runs a radius search by joining on grid cells, then retries with a larger radius for points with
    too few matches. Points in dense regions finish at a small radius. Points in the same group
    share one query when they are close together relative to the radius already searched.
    """
    pending = materialize(points.select(key, group_key, *axes))
    targets = materialize(
        _prune_dense_cells(
            pending, key, group_key, axes, k, tolerance / 2 / (1 + slack)
        )
    )
    n_targets, *extent = targets.agg(
        F.count("*"), *(F.max(a) - F.min(a) for a in axes)
    ).first()
    diameter = math.hypot(*(length or 0.0 for length in extent)) + tolerance
    can_broadcast = n_targets <= max_broadcast_rows

    # The initial radius would cover a few dozen targets if they were evenly spaced along a line.
    radius = max(tolerance, 20 * k * diameter / max(n_targets, 1))
    search_results, searched_radius = [], 0.0
    while True:
        max_offset = (tolerance / 2 + slack * searched_radius) / 2
        snapped = pending.withColumn(
            "origin", _cell_centre(axes, diagonal=2 * max_offset)
        )
        origins = spread(
            snapped.select(group_key, "origin").distinct(), group_key, "origin"
        )
        pairs = _join_within_radius(
            origins, targets, axes, radius, broadcast=can_broadcast
        )
        pairs = pairs.filter(F.col(group_key) != F.col("other")[group_key])
        matches = (
            top_k_per_group(
                pairs,
                [group_key, "origin"],
                ["distance", F.col("other")[key]],
                k,
                "rank",
            )
            .groupBy(group_key, "origin")
            .agg(F.collect_list("other").alias("finds"))
        )
        search_results.append(
            materialize(snapped.join(matches, [group_key, "origin"], "left"))
        )
        is_incomplete = F.col("finds").isNull() | (F.size("finds") < k)
        pending = search_results[-1].filter(is_incomplete).select(key, group_key, *axes)
        searched_radius = radius - max_offset
        radius = radius * _RADIUS_GROWTH_FACTOR
        if searched_radius > diameter or pending.count() == 0:
            break

    distance = _distance_to_other(F.struct(*axes), axes).alias("distance")
    candidates = (
        union_all(search_results)
        .withColumn("other", F.explode("finds"))
        .select(key, F.col("other")[key].alias("neighbour"), distance)
        .distinct()
    )
    ranked = top_k_per_group(
        candidates, [key], ["distance", "neighbour"], k, "neighbour_rank"
    )
    return ranked.select(key, "neighbour_rank", "neighbour", "distance")


def _cell_centre(axes: Sequence[str], diagonal: float) -> Column:
    cell_size = diagonal / math.sqrt(len(axes))
    return F.struct(
        *(
            ((F.floor(F.col(axis) / cell_size) + 0.5) * cell_size).alias(axis)
            for axis in axes
        )
    )


def _distance_to_other(point: Column, axes: Sequence[str]) -> Column:
    deltas = [point[axis] - F.col("other")[axis] for axis in axes]
    return F.sqrt(sum_columns(delta * delta for delta in deltas))


def _prune_dense_cells(
    points: DataFrame,
    key: str,
    group_key: str,
    axes: Sequence[str],
    k: int,
    diagonal: float,
) -> DataFrame:
    """Cap the points per grid cell, keeping enough to give any group ``k`` neighbours."""
    with_cells = points.withColumn("clump", _cell_centre(axes, diagonal))
    capped_per_group = top_k_per_group(
        with_cells, ["clump", group_key], [key], k, "rank"
    )
    return top_k_per_group(capped_per_group, ["clump"], [key], 2 * k, "rank").select(
        *points.columns
    )


def _join_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    axes: Sequence[str],
    radius: float,
    *,
    broadcast: bool,
) -> DataFrame:
    """Join each ``origin`` to all targets within ``radius``, adding ``other`` and ``distance``."""
    # Cells are as wide as the search diameter, so a search overlaps at most two cells per axis.
    cell_size, origin = 2 * radius, F.col("origin")
    corners = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(axes) - 1)))
    origin_cells = origins.withColumn("corner", corners).withColumns(
        {
            axis: F.floor((origin[axis] - radius) / cell_size)
            + F.getbit("corner", F.lit(bit))
            for bit, axis in enumerate(axes)
        }
    )
    cell_indices = [F.floor(F.col(axis) / cell_size).alias(axis) for axis in axes]
    target_cells = targets.select(
        F.struct(*targets.columns).alias("other"), *cell_indices
    )
    if broadcast:
        pairs = origin_cells.join(F.broadcast(target_cells), list(axes))
    else:
        salted = origin_cells.withColumn(
            "salt", F.pmod(F.hash(*origins.columns), _NUM_SALTS)
        )
        replicated = target_cells.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        pairs = spread(salted, *axes, "salt").join(replicated, [*axes, "salt"])
    with_distance = pairs.select(
        *origins.columns, "other", _distance_to_other(origin, axes).alias("distance")
    )
    return with_distance.filter(F.col("distance") <= radius)
