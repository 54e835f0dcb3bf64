"""Reader for a directory of fleet tables, with the cleaned views used by most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.numbers import is_finite
from faultcast.sources import schemas
from faultcast.sources.workspace import Location

_COMPACTED_MARKER = "_COMPACTED"
_EVENT_KEYS = ("event_id", "device_id", "ts")
_COMPACTION_SORT_KEYS = {
    "memory_errors": ("device_id", "ts", "event_id"),
    "telemetry": ("device_id", "ts", "event_id"),
    "controller_events": ("event_id", "ts"),
    "log_lines": ("received_at", "event_id"),
    "risk_scores": ("device_id", "t"),
    "power_events": ("device_id", "ts", "event_id"),
    "repairs": ("device_id", "ts", "repair_id"),
}


@dataclass(frozen=True)
class Fleet:
    """Reads ``<data_dir>/<table>.parquet``, a file or directory, with the table's fixed schema.

    The views deduplicate redelivered rows, which requires a shuffle. Jobs unaffected by duplicates
    (e.g. a maximum or distinct count) can skip it with ``keep_copies=True``. It is always skipped
    for a directory written by :meth:`compact_to`.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table without filtering or deduplication."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self._path(name))

    def devices(self) -> DataFrame:
        """Return the inventory, one row per device."""
        return self.table("devices")

    def errors(self, *, keep_copies: bool = False) -> DataFrame:
        """Return memory errors with a non-null device ID and timestamp."""
        df = self._complete("memory_errors", "device_id", "ts")
        return df if keep_copies else self._once(df, *_EVENT_KEYS)

    def addressed_errors(self, *, keep_copies: bool = False) -> DataFrame:
        """Return memory errors with a complete cell address and a non-null timestamp."""
        df = self._complete("memory_errors", *schemas.CELL_KEYS, "ts")
        return df if keep_copies else self._once(df, *_EVENT_KEYS)

    def events(self, *, keep_copies: bool = False) -> DataFrame:
        """Return telemetry events with a non-null device ID and timestamp."""
        df = self._complete("telemetry", "device_id", "ts")
        return df if keep_copies else self._once(df, *_EVENT_KEYS, "kind")

    def readings(self) -> DataFrame:
        """Return telemetry with a kind and a finite value. Device ID and timestamp may be null."""
        df = self._complete("telemetry", "kind").filter(is_finite("value"))
        return self._once(df, "event_id", "kind")

    def tickets(self) -> DataFrame:
        """Return tickets with a non-null device ID and timestamp. A failure may have several."""
        return self._complete("failures", "device_id", "ts")

    def failures(self) -> DataFrame:
        """Return one row per device and failure time, with its lowest ``failure_id``."""
        by_failure = self.tickets().groupBy("device_id", "ts")
        return by_failure.agg(F.min("failure_id").alias("failure_id"))

    def repairs(self) -> DataFrame:
        """Return repair records with a non-null device ID and timestamp, one or more per repair."""
        return self._complete("repairs", "device_id", "ts")

    def power_dips(self) -> DataFrame:
        """Return voltage dips with a non-null device ID and timestamp, including duplicates."""
        return self._complete("power_events", "device_id", "ts")

    def scores(self, *, keep_copies: bool = False) -> DataFrame:
        """Return the external model's finite risk scores, one per device and timestamp."""
        df = self.table("risk_scores").filter(is_finite("score")).drop("received_at")
        return df if keep_copies else self._once(df, *df.columns)

    def log_lines(self) -> DataFrame:
        """Return deduplicated raw console log lines."""
        return self._once(self.table("log_lines"), "event_id", "line")

    def compact_to(self, target_dir: str) -> Fleet:
        """Copy the fleet tables to a new directory, deduplicating redelivered rows.

        Feeds are sorted by device and time so downstream jobs can pre-aggregate before shuffling.
        The output is marked as deduplicated, so duplicate rows must never be appended to it.
        """
        target = Fleet(self.spark, target_dir)
        for name in schemas.FLEET_TABLES:
            df = self.table(name)
            if sort_keys := _COMPACTION_SORT_KEYS.get(name):
                df = df.distinct().sort(*sort_keys)
            df.write.parquet(target._path(name))
        (Location(self.spark, target_dir) / _COMPACTED_MARKER).touch()
        return target

    @cached_property
    def _is_compact(self) -> bool:
        return (Location(self.spark, self.data_dir) / _COMPACTED_MARKER).exists()

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _complete(self, name: str, *required_columns: str) -> DataFrame:
        # Unlike dropna, plain IS NOT NULL predicates are pushed down to the Parquet scan.
        return self.table(name).filter(
            " AND ".join(f"{column} IS NOT NULL" for column in required_columns)
        )

    def _once(self, df: DataFrame, *keys: str) -> DataFrame:
        # Duplicates match on every column, so any key that includes the row ID works. Predicate
        # pushdown on key columns and pruning of unused non-key columns still apply.
        return df if self._is_compact else df.dropDuplicates(list(keys))
