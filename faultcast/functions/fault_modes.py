"""Classify a memory bank's fault mode from its error footprint.

A footprint is the minimum and maximum event, row and column ID over a set of errors. This is
enough to distinguish one distinct value from several. Footprints can be merged in any order and
are unaffected by duplicate records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from least to most severe.
SEVERITY = ("none", "single", "cell", "column", "row", "bank")

# Maps each footprint column to its aggregate function and source column.
FOOTPRINT_AGGREGATES = {
    f"{prefix}_{column}": (agg_func, column)
    for column in ("event_id", "row_id", "col_id")
    for prefix, agg_func in (("min", F.min), ("max", F.max))
}


def classify_fault_mode(
    is_single_error: Column, is_single_row: Column, is_single_column: Column
) -> Column:
    """Return the first matching fault mode: single, cell, row, column or bank."""
    return (
        F.when(is_single_error, "single")
        .when(is_single_row & is_single_column, "cell")
        .when(is_single_row, "row")
        .when(is_single_column, "column")
        .otherwise("bank")
    )


def classify_footprint() -> Column:
    """Classify the fault mode from the current row's footprint columns."""

    def has_single_value(column: str) -> Column:
        return F.col(f"min_{column}") == F.col(f"max_{column}")

    return classify_fault_mode(
        has_single_value("event_id"),
        has_single_value("row_id"),
        has_single_value("col_id"),
    )
