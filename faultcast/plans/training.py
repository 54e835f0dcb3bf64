"""Jobs that build labelled training sets without data leakage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, SECOND, WEEK, elapsed
from faultcast.operators import samples
from faultcast.operators.features import error_count_name
from faultcast.operators.samples import NEXT_WEEK_RANGE, LabelRange
from faultcast.operators.trailing import (
    TrailingAggregate,
    attach_features,
    event_count,
    compute_trailing_aggregates,
)
from faultcast.plans.defaults import CUTOFF
from faultcast.sources.fleet import Fleet
from faultcast.sources.stores import replace_table
from faultcast.sources.workspace import resolve_output_location


def label_samples(
    spark: SparkSession, data_dir: str, *, label_range: LabelRange = NEXT_WEEK_RANGE
) -> DataFrame:
    """Label each sample by whether a failure follows it; right-censored labels are null."""
    fleet = Fleet(spark, data_dir)
    labelled_df = samples.label_grid(
        samples.build_sample_grid(fleet.devices()), fleet.tickets(), label_range
    )
    return labelled_df.select("device_id", "t", "label")


def temporal_split(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Split samples by time so that no training label window overlaps the test period."""
    grid_df = samples.build_sample_grid(Fleet(spark, data_dir).devices())
    return samples.temporal_split(grid_df, cutoff).select("device_id", "t", "split")


def downsample_negatives(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    rate: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Return all positive training samples and a deterministic, reweighted sample of negatives."""
    fleet = Fleet(spark, data_dir)
    train_df = samples.build_labelled_grid(fleet.devices(), fleet.tickets()).filter(
        NEXT_WEEK_RANGE.ends_by(cutoff)
    )
    return samples.downsample_negatives(train_df, rate, seed).select(
        "device_id", "t", "label", "weight"
    )


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write labelled samples and error features to ``output_dir/samples``, partitioned by split."""
    fleet = Fleet(spark, data_dir)
    count_aggs = {
        error_count_name(window): event_count(window) for window in (DAY, 3 * DAY, WEEK)
    }
    error_history = compute_trailing_aggregates(
        fleet.errors(), count_aggs | {"last": TrailingAggregate(F.max, "ts", WEEK)}
    )
    samples_df = samples.temporal_split(
        samples.build_labelled_grid(fleet.devices(), fleet.tickets()), cutoff
    )
    samples_df = attach_features(
        samples_df.filter(F.col("split") != "purged"),
        error_history,
        counts=list(count_aggs),
    )
    last_error_age = elapsed("last", "t", SECOND).alias("last_error_age_s")
    samples_df = samples_df.select(
        "device_id", "t", "model", *count_aggs, last_error_age, "label", "split"
    )
    table_location = (
        resolve_output_location(spark, output_dir, "build_training_set") / "samples"
    )
    return replace_table(samples_df, table_location.path, "split")
