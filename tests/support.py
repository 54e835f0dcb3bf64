"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from faultcast.plans.catalog import with_shared_views
from faultcast.sources.schemas import TABLES

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return START + timedelta(days=days, **timedelta_kwargs)


def make_feed_df(
    spark: SparkSession, name: str, *rows: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame with the named fleet table's schema. Omitted columns are null."""
    return spark.createDataFrame(rows, TABLES[name])


def write_fleet(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write all fleet tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        if name == "events":
            table = table.set_column(1, "ts", table["ts"].cast(pa.timestamp("us")))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the fleet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the fleet tables and the shared cleaned views."""
    return run_sql(data_dir, with_shared_views(sql)).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with timestamps in UTC."""
    return _with_utc_timestamps(df).to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def apply_reference_cooldown(
    alarms: Iterable[tuple], cooldown: timedelta
) -> list[tuple]:
    """Apply a per-device cooldown to (device, time, ...) alarms in a single time-ordered pass."""
    retained = []
    for alarm in sorted(alarms):
        if (
            not retained
            or alarm[0] != retained[-1][0]
            or alarm[1] >= retained[-1][1] + cooldown
        ):
            retained.append(alarm)
    return retained


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = _with_utc_timestamps(result)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence[object]]
) -> None:
    """Assert that rows match, ignoring order and floating-point rounding differences."""
    actual = collect_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows."""
    result = _with_utc_timestamps(result)
    expected = _with_utc_timestamps(expected)
    assert result.schema.names == expected.schema.names, result.schema.names
    assert result.schema.types == expected.schema.types, result.schema.types
    assert_rows(result, collect_sorted_rows(expected))


def _with_utc_timestamps(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.schema.names)


def _sort_key(row: Sequence[object]) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
