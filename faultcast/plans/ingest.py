"""Jobs that read, validate, merge and store the raw feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.clock import DAY, MINUTE, month_start, utc_date, week_start
from faultcast.operators import feeds, upserts
from faultcast.operators.logs import parse_console_lines
from faultcast.operators.relational import union_all
from faultcast.operators.retention import TieredErrorStore
from faultcast.plans.defaults import EVENT_DELAY
from faultcast.sources.fleet import Fleet
from faultcast.sources.intake import IncrementalReader
from faultcast.sources.log_files import (
    CORRUPT_RECORD,
    LINE,
    decode_lines,
    read_logs,
    write_lines,
)
from faultcast.sources.schemas import EXPORT_RECORD, FLEET_TABLES
from faultcast.sources.stores import IncrementalTable, replace_table, write_by_day
from faultcast.sources.workspace import Location, materialize, resolve_output_location


def read_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded CSV exports as typed rows, keeping malformed lines in ``_corrupt_record``."""
    path = _write_export_files(
        Fleet(spark, data_dir), "csv", resolve_output_location(spark, None, "exports")
    )
    return read_logs(spark, path, EXPORT_RECORD, "csv")


def read_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded JSON exports as typed rows, keeping malformed lines in ``_corrupt_record``."""
    path = _write_export_files(
        Fleet(spark, data_dir), "json", resolve_output_location(spark, None, "exports")
    )
    return read_logs(spark, path, EXPORT_RECORD, "json")


def _write_export_files(fleet: Fleet, fmt: str, staging_dir: Location) -> str:
    """Write the uploaded lines of one format to a new staging directory and return their path."""
    path = (staging_dir / fmt).path
    write_lines(fleet.table("export_lines").filter(F.col("fmt") == fmt), path)
    return path


def ingest_export_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV and JSON exports into a date-partitioned table and reconcile line counts.

    Events are deduplicated, keeping the earliest timestamp, and written to ``output_dir/events``.
    Corrupt and incomplete lines go to ``output_dir/quarantine``. Returns line counts per outcome
    and, for stored events, per day.
    """
    fleet = Fleet(spark, data_dir)
    output = resolve_output_location(spark, output_dir, "ingest_export_files")
    has_null_key = (
        F.col("event_id").isNull() | F.col("device_id").isNull() | F.col("ts").isNull()
    )
    reject_reason = F.when(F.col(CORRUPT_RECORD).isNotNull(), "corrupt").when(
        has_null_key, "incomplete"
    )
    with output.scratch_child("files") as staging_dir:
        records = union_all(
            decode_lines(
                spark.read.text(_write_export_files(fleet, fmt, staging_dir)),
                EXPORT_RECORD,
                fmt,
            )
            for fmt in ("csv", "json")
        )
        validation_cols = {
            "outcome": reject_reason,
            "line": F.when(reject_reason.isNotNull(), F.col(LINE)),
        }
        records = materialize(
            records.withColumns(validation_cols).drop(LINE, CORRUPT_RECORD)
        )

    rejected = records.filter(F.col("outcome").isNotNull()).select("outcome", "line")
    quarantine = replace_table(rejected, (output / "quarantine").path, "outcome")
    valid = records.filter(F.col("outcome").isNull()).select(*EXPORT_RECORD.names)
    events = feeds.deduplicate_events(valid, ["device_id", "kind", "value", "code"])
    stored = write_by_day(events, (output / "events").path, keep_other_days=False)

    def tag_outcome(df: DataFrame, outcome: str, weight: int, *keys: str) -> DataFrame:
        return df.select(
            F.lit(outcome).alias("outcome"), *keys, F.lit(weight).alias("n")
        )

    outcomes = [
        tag_outcome(stored, "stored", 1, "day"),
        tag_outcome(valid, "repeat", 1),
        tag_outcome(stored, "repeat", -1),
        quarantine.select("outcome", F.lit(1).alias("n")),
    ]
    totals = (
        union_all(outcomes).groupBy("outcome", "day").agg(F.sum("n").alias("n_lines"))
    )
    return totals.filter(F.col("n_lines") > 0)


def consolidate_event_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the agent, console and controller feeds into one event store with inventory data.

    Events are written to ``output_dir/events``, partitioned by date. Rows with no device ID or
    timestamp, including unparsed lines, go to ``output_dir/rejected``. Returns counts per day and
    source after deduplication.
    """
    fleet = Fleet(spark, data_dir)
    output = resolve_output_location(spark, output_dir, "consolidate_event_store")
    # Materialize only the console feed, so its text is read and parsed once while the typed feeds
    # keep predicate pushdown for each output.
    records = feeds.union_sources(
        {
            "agent": fleet.table("telemetry"),
            "console": materialize(
                parse_console_lines(fleet.table("log_lines")).drop("parsed")
            ),
            "controller": fleet.table("controller_events"),
        }
    )
    is_valid = F.col("device_id").isNotNull() & F.col("ts").isNotNull()
    replace_table(records.filter(~is_valid), (output / "rejected").path, "source")

    tiebreakers = ["source", "device_id", "received_at", "kind", "code", "sensor"]
    deduplicated = feeds.deduplicate_events(records.filter(is_valid), tiebreakers)
    events = feeds.join_inventory(deduplicated, fleet.devices())
    stored = write_by_day(events, (output / "events").path, keep_other_days=False)
    return stored.groupBy("day", "source").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("device_id").alias("n_devices"),
        F.count_if(~F.col("in_inventory")).alias("n_unlisted"),
    )


def rewrite_days(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = date(2024, 2, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Write raw errors partitioned by date, then overwrite one month with cleaned rows.

    The overwrite leaves all other partitions of ``output_dir/errors`` untouched. Returns a summary
    of each stored day.
    """
    fleet = Fleet(spark, data_dir)
    location = resolve_output_location(spark, output_dir, "rewrite_days") / "errors"
    write_by_day(
        fleet.table("memory_errors").filter(F.col("ts").isNotNull()), location.path
    )
    cleaned = fleet.errors().filter(month_start("ts") == month.replace(day=1))
    stored = write_by_day(cleaned, location.path)
    return stored.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("device_id").alias("n_devices"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def merge_into_day_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the controller feed in monthly batches into telemetry partitioned by event date.

    The table is ``output_dir/events``. An interrupted run resumes where it left off, and later runs
    merge new controller rows from any month. Returns daily counts of stored events and of those
    inserted, replaced or moved from another day.
    """
    fleet = Fleet(spark, data_dir)
    output = resolve_output_location(spark, output_dir, "merge_into_day_store")
    telemetry = fleet.table("telemetry").filter(F.col("ts").isNotNull()).distinct()
    initial_events = telemetry.withColumns(
        {
            "sensor": F.lit(None).cast("string"),
            "source": F.lit("agent"),
            "first_day": utc_date("ts"),
            "day": utc_date("ts"),
        }
    )
    table = IncrementalTable(output / "events", initial_events.schema, "day")
    table.load(initial_events)

    controller = fleet.table("controller_events")
    reader = IncrementalReader(output / "intake", [controller], controller.columns)
    for batch_id, batch_df in reader.batches(month_start("received_at")):
        upserts.upsert_events(
            table, batch_id, batch_df.withColumn("source", F.lit("controller"))
        )

    is_replaced = F.col("first_day").isNotNull() & (F.col("source") == "controller")
    stored = table.read()
    return stored.groupBy("day").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("first_day").isNull()).alias("n_inserted"),
        F.count_if(is_replaced).alias("n_replaced"),
        F.count_if(F.col("first_day") != F.col("day")).alias("n_moved"),
    )


def upsert_daily_error_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily error counts per device, batched by arrival week.

    Late-arriving errors update their event date, however old. The table is
    ``output_dir/daily_counts``. An interrupted run resumes from the first unfinished week, and
    later runs add new errors, including those from a partially processed week.
    """
    output = resolve_output_location(spark, output_dir, "upsert_daily_error_counts")
    errors = Fleet(spark, data_dir).errors(keep_copies=True)
    errors = errors.select("event_id", "device_id", "ts", "received_at")
    schema = upserts.count_daily_errors(errors).schema
    table = IncrementalTable(output / "daily_counts", schema, "day")

    reader = IncrementalReader(output / "intake", [errors], ["event_id"])
    for batch_id, batch_df in reader.batches(week_start("received_at")):
        upserts.upsert_daily_counts(
            table, batch_id, upserts.count_daily_errors(batch_df)
        )
    return table.read()


def archive_old_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_raw: timedelta = 30 * DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Retain raw errors for recent days and aggregate older ones per memory cell.

    Errors are loaded into ``output_dir/raw`` by arrival month and move to ``output_dir/archive``
    as they age. Later runs process only new rows. Returns a summary of each stored day.
    """
    output = resolve_output_location(spark, output_dir, "archive_old_errors")
    errors = (
        Fleet(spark, data_dir).table("memory_errors").filter(F.col("ts").isNotNull())
    )
    store = TieredErrorStore.below(output, errors)
    reader = IncrementalReader(output / "intake", [errors], ["event_id"])
    for batch_id, batch_df in reader.batches(month_start("received_at")):
        store.add(batch_id, batch_df, keep_raw)
    return store.report()


def compact_feeds(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feeds once so downstream jobs can skip their largest shuffle.

    ``output_dir`` must be new and can then be used as their ``data_dir``. Returns input and output
    row counts per table.
    """
    raw = Fleet(spark, data_dir)
    compacted = raw.compact_to(
        resolve_output_location(spark, output_dir, "compact_feeds").path
    )

    def tag_rows(fleet: Fleet, is_compacted: bool) -> DataFrame:
        tagged = {
            name: fleet.table(name).select(F.lit(is_compacted).alias("kept"))
            for name in FLEET_TABLES
        }
        return feeds.union_sources(tagged, "feed")

    combined = union_all([tag_rows(raw, False), tag_rows(compacted, True)])
    return combined.groupBy("feed").agg(
        F.count_if(~F.col("kept")).alias("n_rows"), F.count_if("kept").alias("n_kept")
    )


def merge_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the agent and controller feeds, keeping the earliest record for each event."""
    fleet = Fleet(spark, data_dir)
    sources = {
        "agent": fleet.table("telemetry"),
        "controller": fleet.table("controller_events"),
    }
    return feeds.merge_logs(
        sources, ["received_at", "device_id", "kind", "code", "sensor"]
    ).select(
        "event_id",
        "source",
        "device_id",
        "ts",
        "kind",
        "value",
        "code",
        "sensor",
        "received_at",
    )


def attach_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device attributes onto memory errors, keeping errors from unknown devices."""
    fleet = Fleet(spark, data_dir)
    errors = fleet.table("memory_errors").select("event_id", "device_id", "ts")
    return feeds.join_inventory(errors, fleet.devices())


def feed_quality_audit(
    spark: SparkSession, data_dir: str, *, late_after: timedelta = EVENT_DELAY
) -> DataFrame:
    """Count duplicates, null keys, unknown devices, late rows and clock errors per feed and day."""
    fleet = Fleet(spark, data_dir)
    sources = {
        name: fleet.table(name)
        for name in ("memory_errors", "telemetry", "controller_events")
    }
    return feeds.audit_feeds(sources, fleet.devices(), late_after)


def controller_clock_offsets(
    spark: SparkSession, data_dir: str, *, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Estimate each device's controller-to-agent clock offset, which affects merge precedence."""
    fleet = Fleet(spark, data_dir)
    events = fleet.events(keep_copies=True)
    return feeds.estimate_clock_offsets(
        events, fleet.table("controller_events"), tolerance
    )
