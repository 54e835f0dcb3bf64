"""Retention policy for memory errors: keep recent days raw and archive older ones as summaries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import utc_date
from faultcast.operators.feeds import union_sources
from faultcast.operators.relational import union_all
from faultcast.sources.schemas import CELL_KEYS
from faultcast.sources.stores import TOMBSTONE_COLUMN, IncrementalTable
from faultcast.sources.workspace import Location


@dataclass(frozen=True)
class TieredErrorStore:
    """Two-tier error storage, partitioned by event date.

    ``raw`` holds full records, and ``archive`` holds one summary row per day and cell.
    """

    raw: IncrementalTable
    archive: IncrementalTable
    horizons: Location

    @classmethod
    def below(cls, base_dir: Location, errors: DataFrame) -> TieredErrorStore:
        """Create a store under ``base_dir``, deriving its table schemas from ``errors``."""
        dated_errors = _add_event_date(errors)
        return cls(
            IncrementalTable(base_dir / "raw", dated_errors.schema, "day"),
            IncrementalTable(
                base_dir / "archive", _to_summary_rows(dated_errors).schema, "day"
            ),
            base_dir / "horizons",
        )

    def add(self, batch_id: str, errors: DataFrame, raw_retention: timedelta) -> None:
        """Store a non-empty batch and archive the days older than ``raw_retention``.

        Retention is measured from the latest ``received_at``. Rows are written to the archive
        before they are deleted from the raw table, and both writes are idempotent per batch.
        After an interruption at any point, retrying the batch completes the move.
        """
        (latest_received_date,) = errors.agg(utc_date(F.max("received_at"))).first()
        (self.horizons / str(latest_received_date - raw_retention)).touch()
        is_expired = F.col("day") < date.fromisoformat(max(self.horizons.names()))
        errors = _add_event_date(errors)

        def build_archive_updates() -> DataFrame:
            expired_summaries = _to_summary_rows(
                union_all([self.raw.read(), errors]).filter(is_expired)
            )
            combined = union_all(
                [self.archive.read_partitions_of(expired_summaries), expired_summaries]
            )
            return combined.groupBy("day", *CELL_KEYS).agg(*_summary_aggregates())

        def build_raw_updates() -> DataFrame:
            recent_errors = errors.filter(~is_expired)
            tombstones = (
                self.raw.read()
                .filter(is_expired)
                .select("day", F.lit(True).alias(TOMBSTONE_COLUMN))
            )
            updates = union_all(
                [
                    self.raw.read_partitions_of(recent_errors),
                    recent_errors,
                    tombstones.distinct(),
                ]
            )
            return updates.fillna(False, [TOMBSTONE_COLUMN])

        self.archive.apply(batch_id, build_archive_updates)
        self.raw.apply(batch_id, build_raw_updates)

    def report(self) -> DataFrame:
        """Report each day's ``tier``, stored row count, and the totals preserved by archiving."""
        tiers = {
            "raw": _to_summary_rows(self.raw.read()),
            "archive": self.archive.read(),
        }
        n_errors, first_ts, last_ts = _summary_aggregates()
        return (
            union_sources(tiers, "tier")
            .groupBy("day", "tier")
            .agg(
                F.count("*").alias("n_stored"),
                n_errors,
                F.count_distinct("device_id").alias("n_devices"),
                first_ts,
                last_ts,
            )
        )


def _add_event_date(errors: DataFrame) -> DataFrame:
    return errors.withColumn("day", utc_date("ts"))


def _to_summary_rows(errors: DataFrame) -> DataFrame:
    n_errors = F.lit(1).cast("bigint")
    ts = F.col("ts")
    return errors.select(
        *CELL_KEYS,
        n_errors.alias("n_errors"),
        ts.alias("first_ts"),
        ts.alias("last_ts"),
        "day",
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("n_errors").alias("n_errors"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
