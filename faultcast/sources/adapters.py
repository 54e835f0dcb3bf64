"""Adapters that map external tables to the fleet schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultcast.functions.numbers import ColumnOrName, as_column
from faultcast.sources import schemas


def conform_to_schema(
    df: DataFrame, schema: StructType, **column_mapping: ColumnOrName
) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly.

    Each column comes from its entry in ``column_mapping``, falling back to the input column of
    the same name and then to null.
    """
    unknown_columns = column_mapping.keys() - set(schema.names)
    if unknown_columns:
        raise ValueError(f"not in the target schema: {sorted(unknown_columns)}")
    source_columns = {name: name for name in df.columns} | column_mapping
    return df.select(
        *(
            as_column(source_columns.get(field.name, F.lit(None)))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def customers_as_devices(
    customers_df: DataFrame,
    events_df: DataFrame,
    observed_from: datetime,
    observed_to: datetime,
) -> DataFrame:
    """Map customers up to the maximum event ``user_id`` to devices, using segment as the model."""
    max_user_id = events_df.select(F.max("user_id")).scalar()
    return conform_to_schema(
        customers_df.filter(F.col("c_custkey") <= max_user_id),
        schemas.DEVICES,
        device_id="c_custkey",
        model="c_mktsegment",
        site="c_nationkey",
        observed_from=F.lit(observed_from),
        observed_to=F.lit(observed_to),
    )


def split_error_events(
    events_df: DataFrame, fatal_threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Split distinct error events into (errors, failures); values >= the threshold are failures."""
    value = F.col("value")
    error_events_df = (
        events_df.filter((F.col("event_type") == "error") & ~F.isnan(value))
        .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .distinct()
    )
    errors_df = conform_to_schema(
        error_events_df.filter(value < fatal_threshold),
        schemas.MEMORY_ERRORS,
        device_id="user_id",
    )
    failures_df = conform_to_schema(
        error_events_df.filter(value >= fatal_threshold),
        schemas.FAILURES,
        failure_id="event_id",
        device_id="user_id",
    )
    return errors_df, failures_df
