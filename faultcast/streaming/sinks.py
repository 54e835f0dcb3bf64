"""Streaming sinks. Each resumes from its checkpoint without losing or duplicating output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultcast.sources.stores import LayeredTable, replace_partitions
from faultcast.sources.workspace import Location


@dataclass(frozen=True)
class Sink:
    """A configured stream writer, ready to start, and a function that reads its output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def create_checkpointed_writer(
    stream: DataFrame, output_dir: Location
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to ``output_dir/checkpoint``."""
    return stream.writeStream.option(
        "checkpointLocation", (output_dir / "checkpoint").path
    )


def _make_reader(template_df: DataFrame, table: Location) -> Callable[[], DataFrame]:
    return (
        lambda: table.spark.read.schema(template_df.schema)
        .parquet(table.path)
        .select(*template_df.columns)
    )


def append_sink(stream: DataFrame, output_dir: Location, *partition_cols: str) -> Sink:
    """Build a sink that appends finalized rows to the Parquet table ``output_dir/data``."""
    table = output_dir / "data"
    writer = (
        create_checkpointed_writer(stream, output_dir)
        .format("parquet")
        .option("path", table.path)
    )
    return Sink(writer.partitionBy(*partition_cols), _make_reader(stream, table))


def changelog_sink(stream: DataFrame, output_dir: Location) -> Sink:
    """Build a sink for each micro-batch's updated aggregate rows, partitioned by ``batch_id``."""
    table = output_dir / "data"

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_partitions(add_batch_id(batch_df, batch_id), table.path, "batch_id")

    writer = (
        create_checkpointed_writer(stream, output_dir)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    return Sink(writer, _make_reader(add_batch_id(stream, 0), table))


def upsert_sink(
    stream: DataFrame, output_dir: Location, merge: Callable[[DataFrame], DataFrame]
) -> Sink:
    """Build a sink that upserts into the layered table ``output_dir/data``.

    The table always equals ``merge`` applied to all rows received so far. Each micro-batch writes
    merged rows only for the keys it contains, regardless of table size.
    """
    table = LayeredTable(output_dir / "data", stream.schema, merge)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(f"{batch_id:012}", batch_df)

    return Sink(
        create_checkpointed_writer(stream, output_dir).foreachBatch(upsert_batch),
        table.read,
    )
