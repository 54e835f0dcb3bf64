"""Arithmetic helpers that preserve precision and do not raise under ANSI mode."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_LOG_LOWER_BOUND = -750


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is finite, or null for null input.

    NaN fails the upper bound check because Spark orders it above infinity.
    """
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null, such as a missing count or an empty sum, with 0."""
    return F.coalesce(value, F.lit(0))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    value = as_column(value)
    divisor = F.lit(divisor).cast("bigint")
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return floor_div(as_column(value) + (divisor - 1), divisor)


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or null (which explodes to no rows) if empty."""
    return F.when(start < stop, F.sequence(start, stop - 1))


def signed_log(value: ColumnOrName) -> Column:
    """Apply an order-preserving log transform to any finite number, including negative ones.

    The result changes by 1 per factor of e and stays within 1500 of zero, so values of unknown
    range can be assigned to a bounded number of buckets.
    """
    return zero_if_null(F.signum(value) * (F.log(F.abs(value)) - _LOG_LOWER_BOUND))
