"""Streaming alarms: thresholding, cooldown suppression and joining to failure outcomes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    HOUR,
    bucket_index,
    elapsed,
    to_micros,
    add_duration,
)
from faultcast.functions.numbers import is_finite
from faultcast.operators.alarms import suppress_alarms
from faultcast.operators.samples import NEXT_WEEK_RANGE, LabelRange
from faultcast.sources.workspace import Location
from faultcast.streaming.sinks import Sink, create_checkpointed_writer
from faultcast.streaming.watermarks import END_OF_STREAM, is_on_time, filter_on_time

_MIN_TIMESTAMP = -(2**62)


def _is_high_score(threshold: float) -> Column:
    return is_finite("score") & (F.col("score") >= threshold)


def raise_alarms(scores_df: DataFrame, threshold: float, delay: timedelta) -> DataFrame:
    """Return on-time, finite scores at or above ``threshold``, with a watermark on ``t``."""
    alarms_df = filter_on_time(
        scores_df, delay, time="t", keep=_is_high_score(threshold)
    )
    return alarms_df.select("device_id", "t", "score")


def build_cooldown_alarm_sink(
    scores_df: DataFrame,
    sink_dir: Location,
    threshold: float,
    cooldown: timedelta,
    delay: timedelta,
) -> Sink:
    """Build a sink that raises alarms, applies the cooldown and writes them in order of ``t``.

    An alarm is buffered in ``sink_dir/raised`` until no earlier one can arrive, so output is never
    retracted. Each micro-batch passes its newly finalized time range and the active cooldowns to
    the batch operator, which spreads a high-volume device over many tasks. Keyed state would send
    all of that device's alarms to a single task.
    """
    is_alarm_or_end_marker = (is_on_time(delay, "t") & _is_high_score(threshold)) | (
        F.col("t") == F.lit(END_OF_STREAM)
    )
    alarms_df = scores_df.filter(is_alarm_or_end_marker).select(
        "device_id", "t", "score"
    )
    buffer_dir = sink_dir / "raised"
    output_dir = sink_dir / "data"
    progress_dir = sink_dir / "settled"
    event_micros = F.unix_micros("t")

    def read_batches(table_dir: Location, batch_ids: Iterable[int]) -> DataFrame:
        paths = [(table_dir / str(batch_id)).path for batch_id in batch_ids]
        return sink_dir.spark.read.schema(alarms_df.schema).parquet(*paths)

    def read_watermarks() -> dict[int, int]:
        """Map each committed batch ID to its watermark, before which all alarms are final."""
        return dict(map(int, name.split("=")) for name in progress_dir.names())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_watermarks = read_watermarks()
        if batch_id in batch_watermarks:
            return
        batch_df.write.mode("overwrite").parquet((buffer_dir / str(batch_id)).path)
        prev_watermark = batch_watermarks.get(batch_id - 1, _MIN_TIMESTAMP)
        watermark_expr = F.greatest(
            F.max(event_micros) - to_micros(delay), F.lit(prev_watermark)
        )
        (watermark,) = read_batches(buffer_dir, [batch_id]).agg(watermark_expr).first()

        recent_batch_ids = [
            n
            for n, end in batch_watermarks.items()
            if end >= prev_watermark - to_micros(max(delay, cooldown))
        ]
        candidates_df = (
            read_batches(buffer_dir, [*recent_batch_ids, batch_id])
            .filter((event_micros >= prev_watermark) & (event_micros < watermark))
            .distinct()
        )
        active_cooldowns_df = read_batches(output_dir, recent_batch_ids).filter(
            event_micros > prev_watermark - to_micros(cooldown)
        )
        output_df = suppress_alarms(
            active_cooldowns_df.union(candidates_df), cooldown
        ).filter(event_micros >= prev_watermark)
        output_df.write.mode("overwrite").parquet((output_dir / str(batch_id)).path)
        (progress_dir / f"{batch_id}={watermark}").touch()

    return Sink(
        create_checkpointed_writer(alarms_df, sink_dir).foreachBatch(process_batch),
        lambda: read_batches(output_dir, read_watermarks()),
    )


def join_alarm_outcomes(
    alarms_df: DataFrame,
    tickets_df: DataFrame,
    ticket_delay: timedelta,
    label_range: LabelRange = NEXT_WEEK_RANGE,
) -> DataFrame:
    """Left join each alarm from :func:`raise_alarms` to the failure tickets in its label range.

    An unmatched alarm is emitted with a null ticket once both watermarks have advanced far enough
    to rule out a match. Adding a time bucket to the join key spreads a high-volume device's state
    across partitions and keeps lookups small. Spark derives state expiry from interval arithmetic,
    so the session time zone must be UTC.
    """
    bucket_width = label_range.horizon / 4
    deduplicated_df = alarms_df.dropDuplicates(["device_id", "t"])
    bucketed_alarms_df = deduplicated_df.withColumn(
        "bucket", bucket_index("t", bucket_width)
    )
    warning_buckets = F.sequence(
        bucket_index(add_duration("ts", -label_range.reach), bucket_width),
        bucket_index(add_duration("ts", -label_range.lead), bucket_width),
    )
    failures_df = filter_on_time(tickets_df, ticket_delay).select(
        "failure_id",
        "ts",
        F.col("device_id").alias("failed_device"),
        F.explode(warning_buckets).alias("warning_bucket"),
    )
    join_condition = (
        (F.col("device_id") == F.col("failed_device"))
        & (F.col("bucket") == F.col("warning_bucket"))
        & (F.col("ts") >= F.col("t") + F.lit(label_range.lead))
        & (F.col("ts") < F.col("t") + F.lit(label_range.reach))
    )
    return bucketed_alarms_df.join(failures_df, join_condition, "left").select(
        "device_id",
        "t",
        "failure_id",
        "score",
        elapsed("t", "ts", HOUR).alias("warning_hours"),
    )
