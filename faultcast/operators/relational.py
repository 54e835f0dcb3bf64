"""Relational helpers that complement the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultcast.functions.numbers import ColumnOrName
from faultcast.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join that treats null keys as equal, as groupBy does."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if its row count is small enough.

    Spark cannot reliably estimate the size of a derived table and would shuffle the large side of
    the join before learning it. Tables above ``MAX_BROADCAST_ROWS`` get no hint.
    """
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def aggregate_after_join(
    joined: DataFrame, keys: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Aggregate a join result by keys that include the join keys, preserving skew join handling.

    Spark splits a skewed join partition only if no downstream step relies on the join's
    partitioning. Wrapping the keys in a struct forces a separate shuffle of partial aggregates.
    """
    grouped = joined.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", "*").drop("_keys")


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies this limit before the shuffle (for ``k`` up to 1000 by default), so a
    large group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Explode a row into one row per variant, each mapping output names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike createDataFrame, this starts no Python workers."""
    fields = StructType.fromDDL(schema).fields
    typed_rows = [
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(fields, row)
        }
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(explode_variants(typed_rows))


def spread(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Hash-partition rows across all cores before a high-fan-out or CPU-intensive step.

    Spark sizes tasks by input bytes, so it would otherwise run such a step in too few tasks.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
