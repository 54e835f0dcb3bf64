"""Shared fixtures for the Spark session and the fleet test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from faultcast.session import build_session
from faultcast.sources.workspace import Location
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import write_fleet

# Each example runs a Spark job, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many queries that are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with a large, fractional-hour UTC offset and daylight saving time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a directory lookup for "empty", "awkward" or an external dataset such as "sf0.01"."""
    generated_dirs = {
        "empty": write_fleet(tmp_path_factory.mktemp("empty")),
        "awkward": write_fleet(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
    }

    def get_external_dir(name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)

    return lambda name: generated_dirs.get(name) or get_external_dir(name)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    """Return a fresh output location for a test."""
    return Location(spark, str(tmp_path / "output"))
