"""Working directories and checkpoints on storage shared by all executors."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A path on any Hadoop-compatible file system. ``location / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the qualified URI, using Spark's default file system if the path has no scheme."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        file_system, path = self._hadoop()
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def partitions(self, column: str) -> list[str]:
        """Return the partition values from this directory's ``column=value`` entries."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def touch(self) -> None:
        """Create an empty marker file unless it exists."""
        file_system, path = self._hadoop()
        file_system.createNewFile(path)

    def move_to(self, target: Location) -> None:
        """Rename this path. The target must not exist."""
        file_system, path = self._hadoop()
        if target.exists() or not file_system.rename(path, target._hadoop()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def scratch_child(self, prefix: str) -> Iterator[Location]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        yield temp_dir
        file_system, path = temp_dir._hadoop()
        file_system.delete(path, True)

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def shared_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="faultcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return Location(spark, root)


def resolve_output_location(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Location:
    """Return ``output_dir`` if given, otherwise a unique location under the shared root."""
    if output_dir is not None:
        return Location(spark, output_dir)
    location = shared_root(spark) / f"{job_name}-{uuid.uuid4().hex}"
    logging.getLogger(__name__).info("%s writes to %s", job_name, location.path)
    return location


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint, which survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()
