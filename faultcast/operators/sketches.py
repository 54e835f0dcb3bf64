"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.sources.workspace import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch with m counters has an error of at most 3.5 / m times its input row count.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_FREQUENT_ITEMS_MERGE_GROUPS = 256


def _distinct_sketch(columns: Sequence[str]) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K)


def approx_distinct(
    df: DataFrame,
    group_cols: Sequence[str],
    columns_by_alias: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute exact ``n_rows`` and an approximate distinct count of each column list, per group."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_estimate(_distinct_sketch(columns)).alias(alias)
            for alias, columns in columns_by_alias.items()
        ),
    )


def build_daily_device_sketches(df: DataFrame, group_col: str) -> DataFrame:
    """Compute exact ``n_rows`` and a ``devices`` HLL sketch (max 16 kB) per group and ``day``."""
    return df.groupBy(group_col, "day").agg(
        F.count("*").alias("n_rows"), _distinct_sketch(["device_id"]).alias("devices")
    )


def estimate_rolling_device_counts(
    sketches: DataFrame, group_col: str, window_days: Sequence[int]
) -> DataFrame:
    """Estimate rolling distinct device counts from :func:`build_daily_device_sketches` output."""
    day_window = Window.partitionBy(group_col).orderBy("day_number")

    def estimate_device_count(days: int) -> Column:
        merged_sketch = F.hll_union_agg("devices").over(
            day_window.rangeBetween(1 - days, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"approx_devices_{days}d")

    with_day_number = sketches.withColumn("day_number", F.unix_date("day"))
    return with_day_number.select(
        group_col, "day", "n_rows", *map(estimate_device_count, window_days)
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Summarize ``value`` per group: exact count, min and max, and approximate quantiles.

    Quantile columns are named after their percentile, such as ``p95``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("value", probabilities, round(1 / rank_error))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Find the integer keys that account for roughly ``share`` of the rows or more, in one pass.

    Every key with a frequency of at least ``share`` is reported, and none below ``share / 2``.
    The error in ``approx_rows`` is at most ``share / 4`` of the total row count. Per-task sketches
    are merged in groups rather than on a single reducer; the groups' errors sum to the same bound.
    """
    n_counters = round(4 * _FREQUENT_ITEMS_ERROR_FACTOR / share)
    frequent_items = F.call_function(
        "approx_top_k", F.concat_ws(",", *keys), *[F.lit(n_counters)] * 2
    )
    summaries = materialize(
        df.withColumn("merger", F.spark_partition_id() % _FREQUENT_ITEMS_MERGE_GROUPS)
        .groupBy("merger")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("n_rows"))
    )
    key_parts = F.split("item", ",")
    return (
        summaries.select(F.inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_rows"))
        .select(
            *(
                key_parts[i].cast(df.schema[key].dataType).alias(key)
                for i, key in enumerate(keys)
            ),
            "approx_rows",
            summaries.select(F.sum("n_rows")).scalar().alias("total_rows"),
        )
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("total_rows"))
    )
