"""Incremental ingestion: find the feed rows that a job has not processed yet."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.numbers import zero_if_null
from faultcast.operators.relational import join_null_safe, union_all
from faultcast.sources.stores import read_with_schema_of
from faultcast.sources.workspace import Location, materialize

Batch = tuple[str, DataFrame]

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


@dataclass(frozen=True)
class IncrementalReader:
    """Yields each row of ``feeds`` once, in named batches, across any number of runs.

    The feeds are filtered file scans with a ``received_at`` column, and ``keys`` distinguish rows
    with the same arrival time. A later run may supply the full feeds with new data appended, only
    the new data, or backfilled rows. It skips files already ingested and, within the arrival time
    range of the new files, compares rows with the keys recorded for that range. Redelivered rows
    are yielded again only with ``keep_copies``.
    """

    location: Location
    feeds: Sequence[DataFrame]
    keys: Sequence[str]
    keep_copies: bool = False

    def batches(self, period: Column) -> Iterator[Batch]:
        """Yield new rows as one batch per value of ``period``, ordered by batch name.

        After an interruption, the unfinished run's batches are replayed first with the same names
        and rows, so batch processing must be idempotent.
        """
        for run_dir in self._runs():
            if not (run_dir / "done").exists():
                (pending_dir,) = (
                    name for name in run_dir.names() if name.startswith("pending")
                )
                yield from self._hand_out(run_dir, run_dir / pending_dir)

        if not (new_files_df := self._new_files()).isEmpty():
            run_id = f"{len(self.location.names()):06}"
            run_dir, batch_name = self.location / run_id, F.concat(
                F.lit(f"{run_id}_"), period
            )
            batched_df = self._new_rows(new_files_df).withColumn("batch", batch_name)
            with run_dir.scratch_child("pending") as pending_dir:
                batched_df.write.mode("append").partitionBy("batch").parquet(
                    pending_dir.path
                )
                staged_df = read_with_schema_of(batched_df, pending_dir.path)
                staged_df.select(*self._identity, "batch").write.parquet(
                    (run_dir / "keys").path
                )
                new_files_df.write.parquet((run_dir / "files").path)
                (run_dir / "admitted").touch()
                yield from self._hand_out(run_dir, pending_dir)

    def remembered(self) -> DataFrame:
        """Return the keys, ``received_at`` and ``batch`` of all rows ingested so far."""
        template_df = self._rows.select(*self._identity, F.lit("").alias("batch"))
        paths = [(run_dir / "keys").path for run_dir in self._runs()]
        return self.location.spark.read.schema(template_df.schema).parquet(*paths)

    @property
    def _rows(self) -> DataFrame:
        return union_all(self.feeds)

    @property
    def _identity(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, "received_at"]))

    def _runs(self) -> list[Location]:
        run_dirs = (self.location / name for name in self.location.names())
        return [run_dir for run_dir in run_dirs if (run_dir / "admitted").exists()]

    def _hand_out(self, run_dir: Location, pending_dir: Location) -> Iterator[Batch]:
        for batch_name in pending_dir.partitions("batch"):
            yield batch_name, read_with_schema_of(
                self._rows, (pending_dir / f"batch={batch_name}").path
            )
        (run_dir / "done").touch()

    def _new_files(self) -> DataFrame:
        """Return each new file's min and max arrival time, without opening ingested files."""
        ingested_files_df = self.location.spark.read.schema("file bigint").parquet(
            *((run_dir / "files").path for run_dir in self._runs())
        )
        # Safe to collect: one hash per file, and Spark already holds the file listing in memory.
        ingested_hashes = [row.file for row in ingested_files_df.collect()]
        columns = F.xxhash64(*_FILE_METADATA_COLUMNS).alias("file"), F.unix_micros(
            "received_at"
        ).alias("at")
        return materialize(
            union_all(feed_df.select(*columns) for feed_df in self.feeds)
            .filter(~F.col("file").isin(ingested_hashes))
            .groupBy("file")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        )

    def _new_rows(self, new_files_df: DataFrame) -> DataFrame:
        arrival_range = new_files_df.agg(F.min("first"), F.max("last")).first()
        in_range = F.col("received_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in arrival_range)
        )
        incoming_df = self._rows.filter(in_range)
        if not self.keep_copies:
            incoming_df = incoming_df.dropDuplicates(self._identity)
        if not self._runs():
            return incoming_df
        ingested_counts_df = (
            self.remembered().filter(in_range).groupBy(*self._identity).count()
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self._identity).orderBy("received_at")
        )
        numbered_df = join_null_safe(
            incoming_df, ingested_counts_df, self._identity, "left"
        ).withColumn("copy", row_number)
        return numbered_df.filter(F.col("copy") > zero_if_null("count")).select(
            *incoming_df.columns
        )
