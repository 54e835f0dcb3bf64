"""Streaming jobs that replay the stored feeds in arrival order.

Each job stops and restarts from its checkpoints between deliveries, closes the stream at the end
and returns the output written under ``output_dir``. For a live source, pass its stream to the same
``faultcast.streaming`` functions and start the sink writers.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, WEEK
from faultcast.functions.numbers import zero_if_null
from faultcast.models.forests import score_samples
from faultcast.models.validation import fit_before_cutoff
from faultcast.operators.features import error_count_name
from faultcast.operators.feeds import join_inventory
from faultcast.operators.relational import union_all
from faultcast.operators.samples import label_scores
from faultcast.plans import defaults
from faultcast.sources.fleet import Fleet
from faultcast.sources.workspace import Location, materialize, resolve_output_location
from faultcast.streaming import alarms, tables, windows
from faultcast.streaming.replay import NUM_DELIVERIES, StateStoreConfig, replay
from faultcast.streaming.sinks import Sink, append_sink


def _feeds(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: Fleet(spark, data_dir).table(name) for name in names}


def _build_bucket_sink(telemetry: DataFrame, output: Location) -> Sink:
    counts = windows.count_events_per_bucket(
        telemetry, defaults.BUCKET_WIDTH, defaults.COUNTED_KINDS, defaults.EVENT_DELAY
    )
    return append_sink(counts, output / "buckets")


def _build_burst_sink(memory_errors: DataFrame, output: Location) -> Sink:
    bursts = windows.error_bursts(
        memory_errors, defaults.BURST_GAP, defaults.EVENT_DELAY
    )
    return append_sink(bursts, output / "bursts")


def _build_alarm_sink(risk_scores: DataFrame, output: Location) -> Sink:
    policy = defaults.ALARM_THRESHOLD, defaults.ALARM_COOLDOWN, defaults.SCORE_DELAY
    return alarms.build_cooldown_alarm_sink(risk_scores, output / "alarms", *policy)


def stream_bucket_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Stream deduplicated telemetry event counts per device and six-hour bucket."""
    output = resolve_output_location(spark, output_dir, "stream_bucket_counts")

    def build_sinks(telemetry: DataFrame) -> list[Sink]:
        return [_build_bucket_sink(telemetry, output)]

    return replay(
        _feeds(spark, data_dir, "telemetry"), build_sinks, output, deliveries, state
    )[0]


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Detect error bursts per device and emit each one when it closes."""
    output = resolve_output_location(spark, output_dir, "stream_error_bursts")

    def build_sinks(memory_errors: DataFrame) -> list[Sink]:
        return [_build_burst_sink(memory_errors, output)]

    return replay(
        _feeds(spark, data_dir, "memory_errors"), build_sinks, output, deliveries, state
    )[0]


def stream_suppress_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Raise alarms with a cooldown from a stream of out-of-order scores."""
    output = resolve_output_location(spark, output_dir, "stream_suppress_alarms")

    def build_sinks(risk_scores: DataFrame) -> list[Sink]:
        return [_build_alarm_sink(risk_scores, output)]

    return replay(
        _feeds(spark, data_dir, "risk_scores"), build_sinks, output, deliveries, state
    )[0]


def live_fleet_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the bucket, burst and alarm streams together and aggregate their output per device."""
    output = resolve_output_location(spark, output_dir, "live_fleet_monitor")

    def build_sinks(
        telemetry: DataFrame, memory_errors: DataFrame, risk_scores: DataFrame
    ) -> list[Sink]:
        return [
            _build_bucket_sink(telemetry, output),
            _build_burst_sink(memory_errors, output),
            _build_alarm_sink(risk_scores, output),
        ]

    feeds = _feeds(spark, data_dir, "telemetry", "memory_errors", "risk_scores")
    return (
        union_all(replay(feeds, build_sinks, output, deliveries, state))
        .groupBy("device_id")
        .agg(
            F.count("bucket_start").alias("n_buckets"),
            F.count("first_ts").alias("n_bursts"),
            zero_if_null(F.max("n_errors")).alias("largest_burst"),
            F.count("t").alias("n_alarms"),
        )
    )


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Parse streaming console lines into a date-partitioned table and a quarantine; count both."""
    output = resolve_output_location(spark, output_dir, "stream_log_ingest")

    def build_sinks(log_lines: DataFrame) -> list[Sink]:
        return [tables.build_log_store_sink(log_lines, output / "lines")]

    (lines,) = replay(
        _feeds(spark, data_dir, "log_lines"), build_sinks, output, deliveries, state
    )
    return lines.groupBy("parsed", "day", "kind").agg(F.count("*").alias("n_lines"))


def stream_device_status(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest reading per device and event kind."""
    output = resolve_output_location(spark, output_dir, "stream_device_status")

    def build_sinks(telemetry: DataFrame) -> list[Sink]:
        return [tables.build_device_status_sink(telemetry, output / "status")]

    return replay(
        _feeds(spark, data_dir, "telemetry"), build_sinks, output, deliveries, state
    )[0]


def stream_fault_modes(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Track the fault mode of each memory bank and publish changed banks after each micro-batch."""
    output = resolve_output_location(spark, output_dir, "stream_fault_modes")

    def build_sinks(memory_errors: DataFrame) -> list[Sink]:
        return [tables.fault_modes(memory_errors, output / "banks")]

    return replay(
        _feeds(spark, data_dir, "memory_errors"), build_sinks, output, deliveries, state
    )[0]


def stream_silent_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    silence: timedelta = WEEK,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Report devices that stop sending telemetry, without waiting for their next event."""
    output = resolve_output_location(spark, output_dir, "stream_silent_devices")

    def build_sinks(telemetry: DataFrame) -> list[Sink]:
        return [
            tables.build_silent_device_sink(
                telemetry, output / "activity", silence, defaults.EVENT_DELAY
            )
        ]

    return replay(
        _feeds(spark, data_dir, "telemetry"), build_sinks, output, deliveries, state
    )[0]


def stream_rule_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = defaults.RULE_WINDOW,
    min_errors: int = defaults.RULE_MIN_ERRORS,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate the error threshold rule at each midnight and enrich alarms with inventory data.

    The default threshold is three errors in three days.
    """
    output = resolve_output_location(spark, output_dir, "stream_rule_alarms")

    def build_sinks(memory_errors: DataFrame) -> list[Sink]:
        counts = windows.count_trailing_errors(
            memory_errors, [window], defaults.EVENT_DELAY
        )
        flagged = counts.filter(F.col(error_count_name(window)) >= min_errors)
        devices = Fleet(spark, data_dir).devices().select("device_id", "model", "site")
        return [append_sink(join_inventory(flagged, devices), output / "alarms")]

    return replay(
        _feeds(spark, data_dir, "memory_errors"), build_sinks, output, deliveries, state
    )[0]


def stream_alarm_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Join alarm and failure ticket streams; alarms unmatched after a week are false positives."""
    output = resolve_output_location(spark, output_dir, "stream_alarm_outcomes")

    def build_sinks(risk_scores: DataFrame, failures: DataFrame) -> list[Sink]:
        raised_alarms = alarms.raise_alarms(
            risk_scores, defaults.ALARM_THRESHOLD, defaults.SCORE_DELAY
        )
        outcomes = alarms.join_alarm_outcomes(
            raised_alarms, failures, defaults.TICKET_DELAY
        )
        return [append_sink(outcomes, output / "outcomes")]

    feeds = _feeds(spark, data_dir, "risk_scores", "failures")
    return replay(feeds, build_sinks, output, deliveries, state)[0]


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.CUTOFF,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Stream device scores from a model trained in batch and saved to ``output_dir/model``.

    A resumed run reuses the saved model, so all scores in a directory come from the same model.
    """
    fleet = Fleet(spark, data_dir)
    output = resolve_output_location(spark, output_dir, "stream_model_scoring")
    lookbacks = [DAY, 3 * DAY]
    if not (output / "model" / "_SUCCESS").exists():
        errors = fleet.table("memory_errors")
        historical_counts = windows.count_trailing_errors(
            errors, lookbacks, defaults.EVENT_DELAY
        )
        samples = materialize(
            label_scores(historical_counts, fleet.devices(), fleet.tickets())
        )
        features = list(map(error_count_name, lookbacks))
        # Skip downsampling: only devices with recent errors have samples, so negatives are few.
        model = fit_before_cutoff(
            samples, features, cutoff, negative_rate=1.0, max_depth=4
        )
        model.write().overwrite().save((output / "model").path)
        (output / "model" / "_SUCCESS").touch()

    def build_sinks(memory_errors: DataFrame) -> list[Sink]:
        counts = windows.count_trailing_errors(
            memory_errors, lookbacks, defaults.EVENT_DELAY
        )
        saved_model = PipelineModel.load((output / "model").path)
        scores = score_samples(saved_model, counts.filter(F.col("t") >= F.lit(cutoff)))
        return [append_sink(scores, output / "scores")]

    return replay(
        _feeds(spark, data_dir, "memory_errors"), build_sinks, output, deliveries, state
    )[0]
