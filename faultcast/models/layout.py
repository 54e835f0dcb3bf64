"""Deterministic partitioning of training data for reproducible model fits."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


@contextmanager
def stable_layout(
    rows: DataFrame, n_rows: int, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` deterministically partitioned and sorted, cached until the context exits.

    Spark ML seeds its random generators per partition, so a fixed seed alone does not make a fit
    independent of file sizes, cluster size or shuffle fetch order. The ``keys`` must uniquely
    identify each row, which avoids partition skew even when many rows have identical features.
    """
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION))
    partitioned = rows.repartition(n_partitions, *keys).sortWithinPartitions(
        *keys, *rows.columns
    )
    partitioned.persist()
    try:
        yield partitioned
    finally:
        partitioned.unpersist()
