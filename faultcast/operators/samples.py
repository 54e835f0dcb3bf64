"""Prediction samples: grid generation, labelling, train/test splitting and downsampling.

A sample is a device and a prediction time ``t``. Its features use only events before ``t``,
and its label range is ``[t + lead, t + lead + horizon)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    bucket_index,
    bucket_start,
    ceil_bucket_index,
    add_duration,
)
from faultcast.functions.numbers import index_range
from faultcast.operators.ordered import flag_event_within
from faultcast.operators.relational import spread


@dataclass(frozen=True)
class Grid:
    """Scoring schedule: devices are scored every ``step`` after being observed for ``warmup``."""

    step: timedelta = DAY
    warmup: timedelta = 3 * DAY

    def covers(self, time_col: str = "t") -> Column:
        """Check whether a grid time is in the row's ``[observed_from + warmup, observed_to)``."""
        is_past_warmup = F.col(time_col) >= add_duration("observed_from", self.warmup)
        return is_past_warmup & (F.col(time_col) < F.col("observed_to"))


@dataclass(frozen=True)
class LabelRange:
    """The prediction ``horizon``, which starts after ``lead``, the time needed to act."""

    lead: timedelta = HOUR
    horizon: timedelta = WEEK

    @property
    def reach(self) -> timedelta:
        """The duration from the prediction time to the end of the label range."""
        return self.lead + self.horizon

    def ends_by(self, cutoff: Column | datetime, time_col: str = "t") -> Column:
        """Check whether a sample's label range ends at or before ``cutoff``."""
        return add_duration(time_col, self.reach) <= F.lit(cutoff)


DAILY_GRID = Grid()
NEXT_WEEK_RANGE = LabelRange()


def build_sample_grid(
    devices: DataFrame, grid: Grid = DAILY_GRID, *, key: str = "device_id"
) -> DataFrame:
    """Build a row per device and epoch-aligned ``t`` in ``[observed_from + warmup, observed_to)``.

    Null or reversed bounds produce no rows.
    """
    start_index = ceil_bucket_index(
        add_duration("observed_from", grid.warmup), grid.step
    )
    stop_index = ceil_bucket_index("observed_to", grid.step)
    return (
        spread(devices, key)
        .withColumn("t", F.explode(index_range(start_index, stop_index)))
        .withColumn("t", bucket_start("t", grid.step))
    )


def label_grid(
    samples: DataFrame,
    failures: DataFrame,
    label_range: LabelRange = NEXT_WEEK_RANGE,
    *,
    step: timedelta = DAY,
    key: str = "device_id",
    time_col: str = "ts",
) -> DataFrame:
    """Add ``label`` and ``failure_ts``, the first failure in the label range, to a sample grid.

    The label is null whenever the range ends after ``observed_to``, even if a failure was seen:
    labelling only the positives among these censored samples would inflate the positive rate.
    """
    start_index = bucket_index(add_duration(time_col, -label_range.reach), step) + 1
    stop_index = bucket_index(add_duration(time_col, -label_range.lead), step) + 1
    upcoming_failures = (
        failures.select(
            key,
            time_col,
            F.explode(index_range(start_index, stop_index)).alias("index"),
        )
        .groupBy(key, bucket_start("index", step).alias("t"))
        .agg(F.min(time_col).alias("failure_ts"))
    )
    is_fully_observed = label_range.ends_by(F.col("observed_to"))
    label = F.when(is_fully_observed, F.col("failure_ts").isNotNull().cast("int"))
    # Force a sort-merge join: Spark would broadcast the failures based on their pre-explode size.
    return samples.join(upcoming_failures.hint("merge"), [key, "t"], "left").withColumn(
        "label", label
    )


def build_labelled_grid(
    devices: DataFrame,
    failures: DataFrame,
    grid: Grid = DAILY_GRID,
    label_range: LabelRange = NEXT_WEEK_RANGE,
) -> DataFrame:
    """Build the uncensored grid samples, with ``label`` and ``failure_ts``."""
    samples = build_sample_grid(devices, grid).filter(
        label_range.ends_by(F.col("observed_to"))
    )
    return label_grid(samples, failures, label_range, step=grid.step)


def label_scores(
    scores: DataFrame,
    devices: DataFrame,
    failures: DataFrame,
    label_range: LabelRange = NEXT_WEEK_RANGE,
    *,
    key: str = "device_id",
) -> DataFrame:
    """Return the uncensored scores, with ``label`` and their device's inventory columns.

    Unlike in :func:`label_grid`, ``t`` does not have to be aligned to a grid.
    """
    uncensored_scores = scores.join(devices, key).filter(
        label_range.ends_by(F.col("observed_to"))
    )
    return label_rows(uncensored_scores, failures, label_range, keys=[key])


def label_rows(
    df: DataFrame,
    failures: DataFrame,
    label_range: LabelRange = NEXT_WEEK_RANGE,
    *,
    keys: Sequence[str] = ("device_id",),
    at: str = "t",
) -> DataFrame:
    """Add ``label``: 1 if a failure falls in the row's label range, else 0. Ignores censoring."""
    range_start = add_duration(at, label_range.lead)
    flagged = flag_event_within(
        df, failures, keys, range_start, label_range.horizon, "label"
    )
    return flagged.withColumn("label", F.col("label").cast("int"))


def temporal_split(
    samples: DataFrame, cutoff: datetime, label_range: LabelRange = NEXT_WEEK_RANGE
) -> DataFrame:
    """Add ``split``: train, test, or purged if the label would leak data from after the cutoff."""
    split = (
        F.when(label_range.ends_by(cutoff), "train")
        .when(F.col("t") >= F.lit(cutoff), "test")
        .otherwise("purged")
    )
    return samples.withColumn("split", split)


def downsampling_filter(rate: float, seed: int, *, key: str = "device_id") -> Column:
    """Return a predicate that keeps all positives and a fraction ``rate`` of the negatives.

    Selection is a deterministic hash of the seed and the sample, so it is stable across reruns,
    task retries and changes to other samples, and can be reproduced in any system with MD5.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"rate must be in (0, 1], not {rate}")
    digest = F.md5(F.concat_ws("|", F.lit(seed), key, F.unix_micros("t")))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.col("label") == 1) | (
        (F.col("label") == 0) & (hash_value < math.ceil(rate * 16**8))
    )


def downsample_negatives(
    samples: DataFrame, rate: float, seed: int, *, key: str = "device_id"
) -> DataFrame:
    """Downsample negatives and add ``weight``: 1 for positives, ``1 / rate`` for negatives."""
    downsampled = samples.filter(downsampling_filter(rate, seed, key=key))
    return downsampled.withColumn(
        "weight", F.when(F.col("label") == 1, 1.0).otherwise(1 / rate)
    )
