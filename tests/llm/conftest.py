"""Fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def corpus_dir(fleet_dir: Callable[[str], str]) -> str:
    """Return the sample corpus directory."""
    return fleet_dir("sf0.01")


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Make groups span Arrow batches and partitions, as they do in a large run."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
