"""Batch upserts into tables partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import utc_date
from faultcast.operators.feeds import deduplicate_events
from faultcast.operators.relational import prepare_lookup_table, union_all
from faultcast.sources.stores import TOMBSTONE_COLUMN, IncrementalTable
from faultcast.sources.workspace import materialize


def count_daily_errors(errors: DataFrame) -> DataFrame:
    """Count errors per device and event date, with first and last event time and latest arrival."""
    return errors.groupBy("device_id", utc_date("ts").alias("day")).agg(
        F.count("*").alias("n_errors"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("received_at").alias("last_received_at"),
    )


def upsert_daily_counts(
    table: IncrementalTable, batch_id: str, counts: DataFrame
) -> None:
    """Add a batch's :func:`count_daily_errors` to the table, rewriting only affected partitions."""

    def merge_batch() -> DataFrame:
        return (
            union_all([table.read_partitions_of(counts), counts])
            .groupBy("device_id", "day")
            .agg(
                F.sum("n_errors").alias("n_errors"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )

    table.apply(batch_id, merge_batch)


def upsert_device_sketches(
    table: IncrementalTable, batch_id: str, sketches: DataFrame, by: str
) -> None:
    """Merge a batch's daily device sketches into the table, rewriting only affected partitions."""

    def merge_batch() -> DataFrame:
        incoming = materialize(sketches)
        return (
            union_all([table.read_partitions_of(incoming), incoming])
            .groupBy(by, "day")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.hll_union_agg("devices").alias("devices"),
            )
        )

    table.apply(batch_id, merge_batch)


def upsert_events(table: IncrementalTable, batch_id: str, events: DataFrame) -> None:
    """Insert new events, and update existing ones if the incoming ``ts`` is strictly earlier.

    An update may move an event to another date partition; its stored ``first_day`` is preserved.
    The lookup reads only key columns, and only partitions that gain or lose a row are rewritten.
    """

    def merge_batch() -> DataFrame:
        tiebreakers = [
            column for column in events.columns if column not in ("event_id", "ts")
        ]
        incoming = deduplicate_events(
            events.filter(F.col("ts").isNotNull()), tiebreakers
        )
        # Unlike the outer join below, a semi join lets Spark broadcast a small batch.
        existing = table.read().join(events, "event_id", "left_semi")
        existing = existing.select(
            "event_id",
            "first_day",
            F.col("ts").alias("old_ts"),
            F.col("day").alias("old_day"),
        )
        upserts = prepare_lookup_table(
            incoming.join(existing, "event_id", "left")
            .filter(F.col("old_ts").isNull() | (F.col("ts") < F.col("old_ts")))
            .withColumn("day", utc_date("ts"))
        )
        tombstones = upserts.filter(F.col("old_day") != F.col("day")).select(
            F.col("old_day").alias("day"), F.lit(True).alias(TOMBSTONE_COLUMN)
        )
        changes = union_all([upserts.drop("old_ts", "old_day"), tombstones])
        unchanged = table.read_partitions_of(changes).join(
            upserts, "event_id", "left_anti"
        )
        return union_all([unchanged, changes]).fillna(False, [TOMBSTONE_COLUMN])

    table.apply(batch_id, merge_batch)
