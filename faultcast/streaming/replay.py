"""Replay stored feeds through streaming jobs for backfills and backtests."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.numbers import floor_div
from faultcast.operators.relational import union_all
from faultcast.sources.workspace import Location
from faultcast.streaming.sinks import Sink
from faultcast.streaming.watermarks import create_end_marker

# Session settings required by the streaming operators.
STREAM_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
NUM_DELIVERIES = 3

_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class StateStoreConfig:
    """State store settings: uses RocksDB if ``on_disk`` is true, otherwise the executor heap.

    The number of ``partitions`` is fixed by a stream's first run. 0 means one per core.
    """

    partitions: int = 0
    on_disk: bool = True


def replay(
    feeds: Mapping[str, DataFrame],
    build_sinks: Callable[..., Sequence[Sink]],
    replay_dir: Location,
    deliveries: int = NUM_DELIVERIES,
    state: StateStoreConfig = StateStoreConfig(),
) -> list[DataFrame]:
    """Replay stored feeds to completion and return the output of each sink.

    ``build_sinks`` receives one stream per feed as keyword arguments. The feeds are split into
    ``deliveries`` equal ranges of ``received_at``, which are moved to an input directory one at a
    time, the last with an end-of-stream marker. For each delivery, the queries resume from their
    checkpoints, process the available data and stop, as a scheduled job would.

    Rerunning with the same directory resumes an interrupted replay and leaves a completed one
    unchanged. The marker closes the streams permanently, so different input raises an error.
    """
    min_arrival, max_arrival = _claim_replay_folder(replay_dir, feeds)
    delivery_expr = floor_div(
        F.unix_micros("received_at") - min_arrival,
        (max_arrival - min_arrival) // deliveries + 1,
    )

    session = create_stream_session(replay_dir.spark, state)
    staging_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    streams = {}
    for name, feed_df in feeds.items():
        if not (input_dir / name).exists():
            end_marker_df = create_end_marker(feed_df).withColumn(
                "delivery", F.lit(deliveries - 1)
            )
            staged_df = union_all(
                [feed_df.withColumn("delivery", delivery_expr), end_marker_df]
            )
            staged_df.write.mode("overwrite").partitionBy("delivery").parquet(
                (staging_dir / name).path
            )
            (input_dir / name).make_folder()
        reader = session.readStream.schema(feed_df.schema).option(
            "recursiveFileLookup", "true"
        )
        streams[name] = reader.parquet((input_dir / name).path)

    sinks = build_sinks(**streams)
    pending_deliveries = sorted(
        {int(n) for name in feeds for n in (staging_dir / name).partitions("delivery")}
    )
    for delivery_id in pending_deliveries:
        for name in feeds:
            if (
                delivery_dir := staging_dir / name / f"delivery={delivery_id}"
            ).exists():
                delivery_dir.move_to(input_dir / name / str(delivery_id))
        if delivery_id != pending_deliveries[-1]:
            # Skip the no-data micro-batch: the next delivery emits the results this one finalizes.
            session.conf.set(_NO_DATA_BATCHES_CONF, False)
            catch_up(sinks)
    session.conf.set(_NO_DATA_BATCHES_CONF, True)
    catch_up(sinks)
    return [sink.read() for sink in sinks]


def _claim_replay_folder(
    replay_dir: Location, feeds: Mapping[str, DataFrame]
) -> tuple[int, int]:
    """Validate and record the input fingerprint; return the arrival time range in microseconds."""
    row_hashes_df = union_all(
        feed_df.select(
            F.unix_micros("received_at").alias("at"), F.hash("*").alias("hash")
        )
        for feed_df in feeds.values()
    )
    stats = (
        row_hashes_df.agg(F.min("at"), F.max("at"), F.count("*"), F.try_sum("hash"))
        .fillna(0)
        .first()
    )
    fingerprint = "_".join(map(str, stats))
    if set(replay_dir.partitions("_feeds")) - {fingerprint}:
        raise ValueError(
            f"{replay_dir.path} holds the replay of other rows; use a new folder"
        )
    (replay_dir / f"_feeds={fingerprint}").touch()
    return stats[:2]


def catch_up(sinks: Sequence[Sink]) -> None:
    """Run the sinks' queries concurrently until all available data is processed."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def create_stream_session(
    spark: SparkSession, state: StateStoreConfig = StateStoreConfig()
) -> SparkSession:
    """Create a session with the modifiable config of ``spark`` plus the streaming settings."""
    settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    num_partitions = state.partitions or spark.sparkContext.defaultParallelism
    settings |= STREAM_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
    if state.on_disk:
        settings |= DISK_STATE_SETTINGS
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
