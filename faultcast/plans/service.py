"""Jobs that report module service history, device downtime and the effect of planned repairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultcast.functions.clock import week_start
from faultcast.operators import service
from faultcast.operators.relational import union_all
from faultcast.operators.samples import build_labelled_grid
from faultcast.sources.fleet import Fleet
from faultcast.sources.intake import IncrementalReader
from faultcast.sources.schemas import MODULE_KEYS
from faultcast.sources.stores import LayeredTable
from faultcast.sources.workspace import resolve_output_location


def module_service_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the history of modules in each memory slot, with the errors attributed to each.

    The table is ``output_dir/history``. Swaps and errors are merged in batches by arrival week. A
    late-arriving swap reassigns errors regardless of their age. Later runs process only new rows.
    """
    fleet = Fleet(spark, data_dir)
    output = resolve_output_location(spark, output_dir, "module_service_history")
    swaps = fleet.repairs().filter(F.col("action") == "replace_module")
    feeds = [
        swaps.select(*MODULE_KEYS, "ts", F.lit(True).alias("is_swap"), "received_at"),
        fleet.errors(keep_copies=True).select(
            *MODULE_KEYS, "ts", F.lit(False).alias("is_swap"), "received_at", "event_id"
        ),
    ]
    feeds_with_slot = [feed.filter(F.col("dimm").isNotNull()) for feed in feeds]
    reader = IncrementalReader(
        output / "intake", feeds_with_slot, [*MODULE_KEYS, "ts", "is_swap", "event_id"]
    )
    schema = StructType.fromDDL(service.MODULE_HISTORY_SCHEMA)
    history = LayeredTable(output / "history", schema, service.latest_periods)

    for batch_id, batch_df in reader.batches(week_start("received_at")):
        if not history.has(batch_id):
            prior_events = reader.remembered().filter(F.col("batch") < batch_id)
            stored_periods = history.read_keys_of(batch_df, MODULE_KEYS)
            updated_periods = service.update_module_history(
                stored_periods, batch_df, prior_events
            )
            history.add(batch_id, updated_periods.withColumn("batch", F.lit(batch_id)))
    return history.read().drop("batch")


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, time to recovery and peak concurrent outages per site and week."""
    fleet = Fleet(spark, data_dir)
    reboots = fleet.events(keep_copies=True).filter(F.col("kind") == "reboot")
    recoveries = union_all(
        df.select("device_id", "ts") for df in (fleet.repairs(), reboots)
    )
    outages = service.find_outages(fleet.devices(), fleet.tickets(), recoveries, "site")
    return service.compute_weekly_availability(fleet.devices(), outages, "site")


def preventive_repair_effect(
    spark: SparkSession, data_dir: str, *, band_starts: Sequence[int] = (1, 3, 10, 100)
) -> DataFrame:
    """Estimate the effect of planned repairs on failures, using controls matched on error count."""
    fleet = Fleet(spark, data_dir)
    samples = build_labelled_grid(fleet.devices(), fleet.tickets())
    planned_repairs = fleet.repairs().filter(F.col("failure_id").isNull())
    return service.estimate_matched_repair_effect(
        samples, planned_repairs, fleet.errors(), band_starts, "model"
    )
