"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.numbers import ColumnOrName
from faultcast.operators.relational import aggregate_after_join, prepare_lookup_table

_SAMPLE_HASH_BUCKETS = 1 << 53


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(text_col: ColumnOrName = "text") -> Column:
    """Make a text column Arrow-safe: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def select_id_and_text(docs_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and full text, pruning other columns to avoid extra reads and name clashes."""
    return docs_df.select(
        F.col(id_col).cast("long").alias(id_col), sanitize_text().alias("text")
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``rejected_df``, preserving column order."""
    rejected_ids_df = prepare_lookup_table(
        rejected_df.select(F.col("doc_id").alias("rejected"))
    )
    return docs_df.join(
        rejected_ids_df, docs_df["doc_id"] == rejected_ids_df["rejected"], "left_anti"
    )


def aggregate_by_key(df: DataFrame, key_col: str, *agg_exprs: Column) -> DataFrame:
    """Compute per-key aggregates to be joined back to potentially skewed data.

    Spark only splits a skewed join partition if both sides come directly from a shuffle. A plain
    aggregation would retain its partitioning, leaving all rows of a hot key in a single task.
    """
    return aggregate_after_join(df, [key_col], *agg_exprs)


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample up to ``limit`` rows for model fitting, chosen and ordered by a hash of ``key_cols``.

    Rows are filtered before the shuffle, so only about ``limit`` of them reach a single task.
    """
    hash_bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_SAMPLE_HASH_BUCKETS))
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(hash_bucket < fraction * _SAMPLE_HASH_BUCKETS)
        .orderBy(hash_bucket, *df.columns)
        .limit(limit)
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledPayload:
    """Wrapper around pickled bytes that unpickles directly to the original object."""

    content: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)
