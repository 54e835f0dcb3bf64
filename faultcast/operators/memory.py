"""Spatial analysis of memory errors for fault classification and repair planning.

Input errors must have a complete memory address.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, epoch_hours, add_duration
from faultcast.functions.fault_modes import (
    FOOTPRINT_AGGREGATES,
    SEVERITY,
    classify_fault_mode,
    classify_footprint,
)
from faultcast.functions.numbers import ceil_div, zero_if_null
from faultcast.operators.components import connected_components
from faultcast.operators.ordered import add_block_ids
from faultcast.operators.relational import explode_variants, top_k_per_group, union_all
from faultcast.operators.samples import DAILY_GRID, Grid
from faultcast.operators.trailing import (
    TrailingAggregate,
    attach_features,
    compute_trailing_aggregates,
    compute_trailing_value_stats,
)
from faultcast.sources.schemas import BANK_KEYS, CELL_KEYS, MEMORY_ROW_KEYS, MODULE_KEYS

UNIT_KEYS = {"device": ("device_id",), "module": MODULE_KEYS, "cell": CELL_KEYS}


def _count_errors_per_cell(errors: DataFrame) -> DataFrame:
    return errors.groupBy(*CELL_KEYS).agg(F.count("*").alias("n_errors"))


def fault_modes(errors: DataFrame, as_of: datetime) -> DataFrame:
    """Count each bank's errors before ``as_of`` and classify its fault mode."""
    bank_counts = (
        _count_errors_per_cell(errors.filter(F.col("ts") < F.lit(as_of)))
        .groupBy(*BANK_KEYS)
        .agg(
            F.sum("n_errors").alias("n_errors"),
            F.count_distinct("row_id").alias("n_rows"),
            F.count_distinct("col_id").alias("n_cols"),
            F.count("*").alias("n_cells"),
        )
    )
    mode = classify_fault_mode(
        F.col("n_errors") == 1, F.col("n_rows") == 1, F.col("n_cols") == 1
    )
    return bank_counts.withColumn("mode", mode)


def fault_mode_escalation(errors: DataFrame) -> DataFrame:
    """Return the errors that change their bank's fault mode, with their position as ``n_errors``.

    An error that changes its bank's mode also changes the mode within its own time block. The
    search therefore runs per block first, then across the candidates (at most four per block).
    """
    with_block_ids = add_block_ids(
        errors.select(*CELL_KEYS, "event_id", "ts"),
        BANK_KEYS,
        epoch_hours("ts"),
        "block",
    )
    candidates = _filter_mode_changes(
        with_block_ids.withColumn("weight", F.lit(1)), [*BANK_KEYS, "block"]
    )
    return _filter_mode_changes(candidates, BANK_KEYS).select(
        *BANK_KEYS, "mode", "previous_mode", "event_id", "ts", "n_errors"
    )


def _filter_mode_changes(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter to mode changes. A row's ``weight`` counts itself and the rows dropped after it."""
    window_spec = Window.partitionBy(*keys).orderBy("ts", "event_id")
    preceding_window = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def preceding_value_if_constant(column: str) -> Column:
        min_value = F.min(column).over(preceding_window)
        return F.when(min_value == F.max(column).over(preceding_window), min_value)

    position = F.col("n_errors")
    row = F.col("sole_row")
    col = F.col("sole_col")
    mode = classify_fault_mode(
        position == 1, row == F.col("row_id"), col == F.col("col_id")
    )
    previous_mode = F.when(
        position > 1,
        classify_fault_mode(position == 2, row.isNotNull(), col.isNotNull()),
    )
    next_position = F.coalesce(F.lead(position).over(window_spec), F.col("total") + 1)
    return (
        errors.withColumns(
            {
                "n_errors": zero_if_null(F.sum("weight").over(preceding_window)) + 1,
                "total": F.sum("weight").over(full_window),
                "sole_row": preceding_value_if_constant("row_id"),
                "sole_col": preceding_value_if_constant("col_id"),
            }
        )
        .withColumns({"mode": mode, "previous_mode": previous_mode})
        .filter(~F.col("mode").eqNullSafe(F.col("previous_mode")))
        .withColumn("weight", next_position - position)
    )


def add_worst_fault_mode(
    samples: DataFrame, errors: DataFrame, window: timedelta, *, step: timedelta = DAY
) -> DataFrame:
    """Add ``mode``, the most severe fault mode among the device's banks in the trailing window."""
    footprint_aggs = {
        name: TrailingAggregate(*spec, window)
        for name, spec in FOOTPRINT_AGGREGATES.items()
    }
    bank_footprints = compute_trailing_aggregates(
        errors, footprint_aggs, step=step, keys=BANK_KEYS
    )
    modes = F.lit(list(SEVERITY))
    max_severity = bank_footprints.groupBy("device_id", "t").agg(
        F.max(F.array_position(modes, classify_footprint()) - 1).alias("mode")
    )
    with_severity = attach_features(samples, max_severity, counts=["mode"])
    return with_severity.withColumn("mode", modes[F.col("mode")])


def compute_failure_risk_by_mode(samples: DataFrame) -> DataFrame:
    """Compute the failure rate of labelled samples per ``mode`` and its risk relative to "none"."""
    rates = samples.groupBy("mode").agg(
        F.count("*").alias("n_samples"),
        F.sum("label").alias("n_positive"),
        F.avg("label").alias("failure_rate"),
    )
    # There is only one row per mode, so it is safe to collect them into one row with the baseline.
    baseline_rate = F.when(F.col("mode") == SEVERITY[0], F.col("failure_rate"))
    all_modes = rates.agg(
        F.collect_list(F.struct(*rates.columns)).alias("modes"),
        F.max(baseline_rate).alias("base"),
    )
    return all_modes.select(F.inline("modes"), "base").select(
        *rates.columns, F.try_divide("failure_rate", "base").alias("relative_risk")
    )


def fault_regions(errors: DataFrame, *, edges_per_task: int = 1_000_000) -> DataFrame:
    """Group the faulty cells of each bank into regions connected by shared rows or columns.

    Within each memory row, edges link the faulty columns to the lowest one (the anchor). Regions
    are the connected components of this column graph, which is far smaller than the cell graph.
    """
    anchor = F.min("col_id").over(Window.partitionBy(*MEMORY_ROW_KEYS))
    edges = (
        _count_errors_per_cell(errors)
        .withColumn("anchor", anchor)
        .groupBy(*BANK_KEYS, "col_id", "anchor")
        .agg(
            F.min("row_id").alias("min_row"),
            F.count("*").alias("n_cells"),
            F.sum("n_errors").alias("n_errors"),
        )
    )
    # Every memory row has exactly one cell in its anchor column.
    anchor_row_count = F.when(F.col("col_id") == F.col("anchor"), F.col("n_cells"))
    return (
        connected_components(
            edges, BANK_KEYS, "col_id", "anchor", edges_per_task=edges_per_task
        )
        .groupBy(*BANK_KEYS, "component")
        .agg(
            F.min("min_row").alias("min_row"),
            F.min("col_id").alias("min_col"),
            F.sum("n_cells").alias("n_cells"),
            F.sum(anchor_row_count).alias("n_rows"),
            F.count_distinct("col_id").alias("n_cols"),
            F.sum("n_errors").alias("n_errors"),
        )
        .drop("component")
    )


def fault_persistence(
    errors: DataFrame, devices: DataFrame, min_duration: timedelta, by: str
) -> DataFrame:
    """Count faulty cells and their errors per device attribute and ``persistence``.

    A cell is "one_off" if it has a single error, "lasting" if its errors span at least
    ``min_duration``, and "brief" otherwise. Unknown devices are grouped under a null attribute.
    """
    persistence = (
        F.when(F.count("*") == 1, "one_off")
        .when(F.max("ts") >= add_duration(F.min("ts"), min_duration), "lasting")
        .otherwise("brief")
    )
    group_errors = F.sum("n_errors").over(Window.partitionBy(by))
    return (
        errors.groupBy(*CELL_KEYS)
        .agg(persistence.alias("persistence"), F.count("*").alias("n_errors"))
        .groupBy("device_id", "persistence")
        .agg(F.count("*").alias("n_cells"), F.sum("n_errors").alias("n_errors"))
        .join(devices, "device_id", "left")
        .groupBy(by, "persistence")
        .agg(
            F.count("*").alias("n_devices"),
            F.sum("n_cells").alias("n_cells"),
            F.sum("n_errors").alias("n_errors"),
        )
        .withColumn("error_share", F.col("n_errors") / group_errors)
    )


def compute_error_concentration(
    errors: DataFrame,
    top_pcts: Sequence[int],
    units: Mapping[str, Sequence[str]] = UNIT_KEYS,
) -> DataFrame:
    """Compute the error share of the top k percent of devices, modules and cells by error count.

    Uses a histogram of error counts instead of ranking individual units. The histogram stays
    small because n errors produce fewer than ``sqrt(2 n)`` distinct counts.
    """
    cell_counts = _count_errors_per_cell(errors)
    histogram = (
        union_all(
            cell_counts.groupBy(*keys).agg(
                F.lit(unit).alias("unit"), F.sum("n_errors").alias("size")
            )
            for unit, keys in units.items()
        )
        .groupBy("unit", "size")
        .agg(F.count("*").alias("n"))
    )
    unit_window = Window.partitionBy("unit")
    ranked = histogram.withColumns(
        {
            "noisier": F.sum("n").over(unit_window.orderBy(F.desc("size")))
            - F.col("n"),
            "total": F.sum("n").over(unit_window),
        }
    ).withColumn("top_pct", F.explode(F.lit(list(top_pcts))))

    n_target = ceil_div(F.col("total") * F.col("top_pct"), 100)
    n_selected = F.greatest(F.lit(0), F.least("n", n_target - F.col("noisier")))
    n_errors = F.sum(n_selected * F.col("size"))
    return ranked.groupBy("unit", "top_pct").agg(
        F.sum(n_selected).alias("n_units"),
        n_errors.alias("n_errors"),
        (n_errors / F.sum(F.col("n") * F.col("size"))).alias("error_share"),
    )


def evaluate_row_retirement(errors: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count rows retired and errors avoided by retiring a memory row at its Nth error, per N."""
    counts_by_ts = errors.groupBy(*MEMORY_ROW_KEYS, "ts").agg(F.count("*").alias("n"))
    totals = counts_by_ts.groupBy(*MEMORY_ROW_KEYS).agg(F.sum("n").alias("total"))

    earliest = top_k_per_group(
        counts_by_ts, MEMORY_ROW_KEYS, ["ts"], max(thresholds), "rank"
    )
    running_count = F.sum("n").over(Window.partitionBy(*MEMORY_ROW_KEYS).orderBy("ts"))
    counts_at_retirement = (
        earliest.withColumn("seen", running_count)
        .groupBy(*MEMORY_ROW_KEYS)
        .agg(
            *(
                F.min(F.when(F.col("seen") >= n, F.col("seen"))).alias(f"seen_{n}")
                for n in thresholds
            )
        )
    )
    device_stats = (
        totals.join(counts_at_retirement, list(MEMORY_ROW_KEYS))
        .groupBy("device_id")
        .agg(
            F.sum("total").alias("total"),
            *(F.count(f"seen_{n}").alias(f"retired_{n}") for n in thresholds),
            *(
                F.sum(F.col("total") - F.col(f"seen_{n}")).alias(f"avoided_{n}")
                for n in thresholds
            ),
        )
    )

    def retirement_metrics(n: int) -> dict[str, object]:
        retired = F.col(f"retired_{n}")
        avoided = zero_if_null(F.sum(f"avoided_{n}"))
        return {
            "after_errors": n,
            "n_retired": zero_if_null(F.sum(retired)),
            "n_devices": F.count_if(retired > 0),
            "max_per_device": zero_if_null(F.max(retired)),
            "n_avoided": avoided,
            "avoided_share": F.try_divide(avoided, F.sum("total")),
        }

    return device_stats.agg(explode_variants(map(retirement_metrics, thresholds)))


def repair_watchlist(
    errors: DataFrame,
    devices: DataFrame,
    window: timedelta,
    min_errors: int,
    top_k: int,
    grid: Grid = DAILY_GRID,
) -> DataFrame:
    """Return the ``top_k`` modules by faulty cell count for each grid time and site.

    Only errors already received at each grid time are counted.
    """
    address_cols = [column for column in CELL_KEYS if column not in MODULE_KEYS]
    module_stats = (
        compute_trailing_value_stats(
            errors,
            MODULE_KEYS,
            address_cols,
            window,
            step=grid.step,
            known_at="received_at",
        )
        .withColumnsRenamed({"n_events": "n_errors", "n_values": "n_cells"})
        .filter(F.col("n_errors") >= min_errors)
    )
    candidates = module_stats.join(devices, "device_id").filter(grid.covers())
    priority_order = [F.desc("n_cells"), F.desc("n_errors"), *MODULE_KEYS]
    return top_k_per_group(
        candidates, ["t", "site"], priority_order, top_k, "list_rank"
    ).select("t", "site", "list_rank", *MODULE_KEYS, "model", "n_errors", "n_cells")
