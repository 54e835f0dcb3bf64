"""Late-data filtering and watermarks for streaming queries.

Streams arrive in ``received_at`` order. Lateness is evaluated per row against arrival time rather
than the watermark, so results never depend on batch boundaries, and a sender whose clock runs
years ahead cannot advance the watermark and cause other senders' rows to be dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from faultcast.functions.clock import SECOND, elapsed_micros, to_micros, utc_datetime

END_OF_STREAM = utc_datetime(9000, 1, 1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def create_end_marker(template_df: DataFrame) -> DataFrame:
    """Create a sentinel row that permanently ends a stream and flushes all pending results."""
    values = [
        F.lit(END_OF_STREAM if field.dataType == TimestampType() else 0).cast(
            field.dataType
        )
        for field in template_df.schema
    ]
    return (
        template_df.sparkSession.range(0, 1, numPartitions=1)
        .select(*values)
        .toDF(*template_df.columns)
    )


def is_on_time(delay: timedelta, time: str = "ts") -> Column:
    """Return whether a row has a device id and arrived 0 to ``delay`` after its event time."""
    latency_micros = elapsed_micros(time, "received_at")
    return F.col("device_id").isNotNull() & latency_micros.between(0, to_micros(delay))


def filter_on_time(
    stream: DataFrame, delay: timedelta, *, time: str = "ts", keep: Column | None = None
) -> DataFrame:
    """Filter to rows that satisfy :func:`is_on_time` and apply a watermark.

    Pass additional predicates in ``keep``: Catalyst would push a downstream filter below the
    watermark, where it might discard the end marker.
    """
    is_valid = is_on_time(delay, time)
    if keep is not None:
        is_valid &= keep
    is_marker = F.col(time) == F.lit(END_OF_STREAM)
    # Spark drops rows that fall exactly on the watermark, so add one second to the delay.
    watermarked = stream.filter(is_valid | is_marker).withWatermark(
        time, format_interval(delay + SECOND)
    )
    return watermarked.filter(~is_marker)


def deduplicate_on_time(stream: DataFrame, delay: timedelta) -> DataFrame:
    """Deduplicate the events from :func:`filter_on_time`, retaining state for ``delay``."""
    return filter_on_time(stream, delay).dropDuplicates(["event_id", "ts"])
