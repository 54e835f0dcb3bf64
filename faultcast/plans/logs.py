"""Jobs that parse and analyze raw console logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.operators import logs
from faultcast.operators.template_mining import mine_templates
from faultcast.sources.fleet import Fleet


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse console lines into typed columns, keeping unmatched lines with ``parsed`` false."""
    lines = logs.parse_console_lines(Fleet(spark, data_dir).table("log_lines"))
    return lines.select(
        "event_id", "device_id", "ts", "kind", "value", "code", "parsed"
    ).distinct()


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per template after masking timestamps, hex values and numbers."""
    return logs.count_log_templates(Fleet(spark, data_dir).log_lines())


def mined_log_templates(
    spark: SparkSession, data_dir: str, *, min_variants: int = 4
) -> DataFrame:
    """Mine templates from log lines, masking variable tokens such as task names."""
    return mine_templates(Fleet(spark, data_dir).log_lines(), min_variants=min_variants)


def template_daily_trend(
    spark: SparkSession, data_dir: str, *, min_lines: int = 5, factor: int = 3
) -> DataFrame:
    """Detect new or spiking templates per day, for example after a firmware rollout."""
    return logs.template_daily_trend(
        Fleet(spark, data_dir).log_lines(), min_lines, factor
    )


def template_failure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift to identify templates that tend to appear in the week before a failure."""
    fleet = Fleet(spark, data_dir)
    parsed = logs.parse_log_lines(fleet.log_lines()).filter("parsed")
    return logs.compute_template_failure_lift(parsed, fleet.tickets())
