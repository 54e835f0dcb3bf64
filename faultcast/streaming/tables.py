"""Tables maintained incrementally by streaming queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.clock import (
    DAY,
    bucket_index,
    elapsed_micros,
    to_micros,
    utc_date,
)
from faultcast.functions.fault_modes import FOOTPRINT_AGGREGATES, classify_footprint
from faultcast.operators.logs import parse_console_lines
from faultcast.operators.relational import first_per_group
from faultcast.operators.timing import sessionize_spans
from faultcast.sources.schemas import BANK_KEYS
from faultcast.sources.workspace import Location
from faultcast.streaming.sinks import Sink, append_sink, changelog_sink, upsert_sink
from faultcast.streaming.watermarks import (
    END_OF_STREAM,
    format_interval,
    filter_on_time,
)


def _drop_end_marker(stream: DataFrame) -> DataFrame:
    return stream.filter(F.col("received_at") != F.lit(END_OF_STREAM))


def build_log_store_sink(
    lines: DataFrame, output_dir: Location, disorder: timedelta | None = DAY
) -> Sink:
    """Build a sink that stores parsed console lines by event date and quarantines malformed ones.

    A single query writes both to ``output_dir/data``: typed rows go to the ``parsed=true``
    partition, and malformed lines go unchanged to ``parsed=false``.

    A redelivered line keeps its ``received_at``, so deduplication uses arrival time and no event
    is too old to be stored. ``disorder`` is the watermark delay on arrival time; lines further out
    of order are dropped. With None, no line is dropped as late, but all ids stay in the state.
    """
    raw_lines = _drop_end_marker(lines)
    if disorder is not None:
        raw_lines = raw_lines.withWatermark("received_at", format_interval(disorder))
    records = parse_console_lines(
        raw_lines.dropDuplicates(["event_id", "received_at"])
    ).withColumns(
        {"line": F.when(~F.col("parsed"), F.col("line")), "day": utc_date("ts")}
    )
    return append_sink(records, output_dir, "parsed", "day")


def build_device_status_sink(events: DataFrame, output_dir: Location) -> Sink:
    """Build a sink that upserts the latest event per device and kind.

    Ties are broken by the highest ``event_id``. Events timestamped after their arrival are
    ignored, so a device clock that runs ahead cannot block later status updates.
    """
    keys = ["device_id", "kind"]
    valid_events = (
        _drop_end_marker(events)
        .dropna(subset=keys)
        .filter(F.col("ts") <= F.col("received_at"))
        .select(*keys, "event_id", "ts", "value", "code")
    )

    def get_latest_events(df: DataFrame) -> DataFrame:
        return first_per_group(df, keys, [F.desc("ts"), F.desc("event_id")])

    return upsert_sink(valid_events, output_dir, get_latest_events)


def fault_modes(errors: DataFrame, output_dir: Location) -> Sink:
    """Build a sink that tracks each memory bank's fault mode over all errors, however late.

    The state per bank is its error footprint: eight aggregates that are unaffected by duplicates,
    so no per-event deduplication state is needed.
    """
    bank_modes = (
        _drop_end_marker(errors)
        .dropna()
        .groupBy(*BANK_KEYS)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in FOOTPRINT_AGGREGATES.items()
            ),
        )
        .select(*BANK_KEYS, classify_footprint().alias("mode"), "first_ts", "last_ts")
    )
    changelog = changelog_sink(bank_modes, output_dir)

    def read_latest_modes() -> DataFrame:
        return first_per_group(changelog.read(), BANK_KEYS, [F.desc("batch_id")]).drop(
            "batch_id"
        )

    return Sink(changelog.writer, read_latest_modes)


def build_silent_device_sink(
    events: DataFrame, output_dir: Location, max_gap: timedelta, delay: timedelta
) -> Sink:
    """Build a sink that tracks when devices sent no events for longer than ``max_gap``.

    The table stores each device's activity sessions, and the gaps are derived on read. A gap runs
    from the end of one session to the start of the next (``resumed_at``) or, if the device has not
    resumed, to the latest event from any device.
    """
    event_spans = filter_on_time(events, delay).select(
        "device_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts")
    )
    span_bounds = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]

    def merge_sessions(df: DataFrame) -> DataFrame:
        spans = df.groupBy("device_id", bucket_index("first_ts", max_gap)).agg(
            *span_bounds
        )
        sessions = sessionize_spans(spans, ["device_id"], max_gap, "spell")
        return sessions.groupBy("device_id", "spell").agg(*span_bounds).drop("spell")

    session_sink = upsert_sink(event_spans, output_dir, merge_sessions)

    def read_gaps() -> DataFrame:
        sessions = session_sink.read()
        resumed_at = F.lead("first_ts").over(
            Window.partitionBy("device_id").orderBy("first_ts")
        )
        gap_end = F.coalesce("resumed_at", sessions.select(F.max("last_ts")).scalar())
        return sessions.select(
            "device_id",
            F.col("last_ts").alias("last_seen"),
            resumed_at.alias("resumed_at"),
        ).filter(elapsed_micros("last_seen", gap_end) > to_micros(max_gap))

    return Sink(session_sink.writer, read_gaps)
