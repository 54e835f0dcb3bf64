"""Parquet tables with idempotent writes and incremental batch updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultcast.functions.clock import utc_date
from faultcast.sources.workspace import Location

TOMBSTONE_COLUMN = "_removed"


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
    # Rebalancing gives a small partition one file and splits a large one over many tasks.
    _overwrite(rows.hint("rebalance", partition), path, partition, "dynamic")


def replace_table(rows: DataFrame, path: str, partition: str) -> DataFrame:
    """Overwrite a whole table with few partitions, without a shuffle, and read it back."""
    _overwrite(rows, path, partition, "static")
    return read_with_schema_of(rows, path)


def write_by_day(
    rows: DataFrame, path: str, *, time: str = "ts", keep_other_days: bool = True
) -> DataFrame:
    """Write rows partitioned by ``day``, the UTC date of ``time``, and read back the whole table.

    A rerun overwrites only the dates present in ``rows``, unless ``keep_other_days`` is false.
    """
    dated_df = rows.withColumn("day", utc_date(time))
    _overwrite(
        dated_df.hint("rebalance", "day"),
        path,
        "day",
        "dynamic" if keep_other_days else "static",
    )
    return read_with_schema_of(dated_df, path)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _overwrite(rows: DataFrame, path: str, partition: str, scope: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
    writer.partitionBy(partition).parquet(path)


@dataclass(frozen=True)
class IncrementalTable:
    """A single-writer Parquet table that applies each named batch exactly once.

    It is partitioned by a non-null date or numeric column. Overwriting multiple partitions is not
    atomic, and their new rows derive from the old ones, so a batch stages its result under
    ``_batches``, copies it into place, then writes a commit marker. After an interruption at any
    point, reapplying the batch completes the write.
    """

    location: Location
    schema: StructType
    partition: str

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first write."""
        return self._read_folders([self.location] if self.location.exists() else [])

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions present in ``rows``, without listing the others."""
        partition_dirs = [
            self._folder(row[0])
            for row in rows.select(self.partition).distinct().collect()
        ]
        return self._read_folders(
            [directory for directory in partition_dirs if directory.exists()]
        )

    def load(self, rows: DataFrame) -> None:
        """Run the initial load before the first batch. No-op if already loaded."""
        marker = self.location / "_loaded"
        if not marker.exists():
            self._publish(rows, marker)

    def apply(
        self, batch_name: str, compute_partitions: Callable[[], DataFrame]
    ) -> None:
        """Overwrite partitions with the result of ``compute_partitions``, unless already applied.

        The result must hold the full new contents of every partition it includes. Rows where the
        optional ``_removed`` column is true are tombstones: they mark their partition for
        overwrite but are not stored, which lets a batch empty a partition.
        """
        spark = self.location.spark
        journal_dir = self.location / "_batches" / batch_name
        if (journal_dir / "done").exists():
            return
        for attempt in journal_dir.names():
            if (journal_dir / attempt / "_SUCCESS").exists():
                self._publish(
                    spark.read.parquet((journal_dir / attempt).path),
                    journal_dir / "done",
                )
                return
        with journal_dir.scratch_child("staged") as staging_dir:
            updated_df = compute_partitions()
            updated_df.write.mode("append").parquet(staging_dir.path)
            (staging_dir / "_SUCCESS").touch()
            self._publish(
                spark.read.schema(updated_df.schema).parquet(staging_dir.path),
                journal_dir / "done",
            )

    def _publish(self, rows: DataFrame, marker: Location) -> None:
        if TOMBSTONE_COLUMN in rows.columns:
            self._empty_vacated_partitions(rows)
            rows = rows.filter(~F.col(TOMBSTONE_COLUMN))
        replace_partitions(
            rows.select(*self.schema.names), self.location.path, self.partition
        )
        marker.touch()

    def _empty_vacated_partitions(self, rows: DataFrame) -> None:
        # Dynamic overwrite skips partitions with no rows, so overwrite each with an empty file.
        partition_status_df = rows.groupBy(self.partition).agg(
            F.bool_and(TOMBSTONE_COLUMN).alias("vacated")
        )
        empty_df = rows.drop(TOMBSTONE_COLUMN, self.partition).limit(0)
        for value, _ in partition_status_df.filter("vacated").collect():
            empty_df.write.mode("overwrite").parquet(self._folder(value).path)

    def _folder(self, value: object) -> Location:
        return self.location / f"{self.partition}={value}"

    def _read_folders(self, directories: Sequence[Location]) -> DataFrame:
        reader = self.location.spark.read.schema(self.schema)
        if directories:
            reader = reader.option("basePath", self.location.path)
        return reader.parquet(*(directory.path for directory in directories)).select(
            *self.schema.names
        )


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table for updates spread across all keys. Write cost scales with batch size.

    Each named batch is written to a directory, a *layer*, and reads apply ``merge`` to all layers.
    ``merge`` must reduce rows per key, preserve the columns, and be safe to reapply to its output.
    Every ``fan_in`` layers of the same size are compacted into a larger one, so write amplification
    is logarithmic. Directories no longer listed by :meth:`layers` are retained for active readers
    and may be deleted. Only a single writer is supported.
    """

    location: Location
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def read(self) -> DataFrame:
        """Read the merged table, which is empty before the first batch."""
        return self.merge(self._stack(self.layers())).select(*self.schema.names)

    def read_keys_of(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the current rows for the keys present in ``rows``, merging only those keys."""
        return self.merge(
            self._stack(self.layers()).join(rows.select(*keys).distinct(), [*keys])
        )

    def layers(self) -> list[str]:
        """List the active layers, newest first, each named by its first and last batch number."""
        active_layers = []
        for name in sorted(
            self._folders(),
            key=lambda name: (
                -_parse_layer_range(name)[1],
                _parse_layer_range(name)[0],
            ),
        ):
            if (
                not active_layers
                or _parse_layer_range(name)[1]
                < _parse_layer_range(active_layers[-1])[0]
            ):
                active_layers.append(name)
        return active_layers

    def has(self, batch_name: str) -> bool:
        """Return whether a batch was already added. Batches must be added in name order."""
        return any(batch_name <= name.split("-", 2)[2] for name in self.layers()[:1])

    def add(self, batch_name: str, changes_df: DataFrame) -> None:
        """Add a batch atomically. No-op if it was already added."""
        if self.has(batch_name):
            return
        layers = self.layers()
        batch_number, layer_size = (
            _parse_layer_range(layers[0])[1] + 1 if layers else 1
        ), 1
        while batch_number % (layer_size * self.fan_in) == 0:
            layer_size *= self.fan_in
        to_compact_df = self._stack(
            [
                name
                for name in layers
                if _parse_layer_range(name)[0] > batch_number - layer_size
            ]
        )
        with self.location.scratch_child("_writing") as staging_dir:
            merged_df = self.merge(
                to_compact_df.unionByName(changes_df.select(*self.schema.names))
            )
            merged_df.write.parquet((staging_dir / "rows").path)
            (staging_dir / "rows").move_to(
                self.location
                / f"{batch_number - layer_size + 1}-{batch_number}-{batch_name}"
            )

    def _folders(self) -> list[str]:
        return [name for name in self.location.names() if name[0].isdigit()]

    def _stack(self, layers: Sequence[str]) -> DataFrame:
        paths = [(self.location / name).path for name in layers]
        return self.location.spark.read.schema(self.schema).parquet(*paths)


def _parse_layer_range(layer: str) -> tuple[int, int]:
    first, last, _ = layer.split("-", 2)
    return int(first), int(last)
