"""Console log parsing and aggregation by log template."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from faultcast.functions.clock import utc_date
from faultcast.functions.numbers import ColumnOrName, as_column, zero_if_null
from faultcast.functions.text import (
    TIMESTAMP_PATTERN,
    is_well_formed,
    parse_json,
    parse_utc_timestamp,
)
from faultcast.operators.samples import NEXT_WEEK_RANGE, LabelRange, label_rows
from faultcast.sources.workspace import materialize


@dataclass(frozen=True)
class LineFormat:
    """A full-line regex, with a field name and converter for each capture group in order.

    A line parses if it matches and no converter returns null. Groups must not span newlines.
    """

    pattern: str
    fields: Mapping[str, Callable[[Column], Column]]


CONSOLE_FORMAT = LineFormat(
    rf"({TIMESTAMP_PATTERN}) dev-(\d+) ([a-z]+) value=(-?\d+\.\d\d) (\{{[^\r\n]*\}})",
    {
        "ts": parse_utc_timestamp,
        "device_id": lambda text: text.try_cast("bigint"),
        "kind": lambda text: text,
        "value": lambda text: text.try_cast("double"),
        "payload": lambda text: text,
    },
)

# (pattern, placeholder) pairs. Order matters: each mask is applied to the previous one's output.
MASKS = (
    (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", "<TS>"),
    (r"0x[0-9a-fA-F]+", "<HEX>"),
    (r"\d+(\.\d+)?", "<NUM>"),
)


def parse_log_lines(
    lines: DataFrame, line_format: LineFormat = CONSOLE_FORMAT
) -> DataFrame:
    """Add the format's typed fields and a ``parsed`` flag. Malformed lines get null fields."""
    field_names = list(line_format.fields)
    # A single regexp_replace extracts all groups, whereas regexp_extract would run once per group.
    # The fallback alternative consumes non-matching lines and leaves the field groups empty.
    pattern_with_fallback = rf"\A(?:{line_format.pattern}\z|(?s:(.+)))"
    replacement = "\n".join(f"${number}" for number in range(1, len(field_names) + 2))
    captures = F.split(
        F.regexp_replace("line", pattern_with_fallback, replacement),
        "\n",
        len(field_names) + 1,
    )
    # Exploding a one-element array stops Catalyst from inlining the regex into downstream filters.
    matched = lines.withColumn("_texts", F.explode(F.array(captures)))

    typed_fields = {
        name: convert(F.get("_texts", index))
        for index, (name, convert) in enumerate(line_format.fields.items())
    }
    is_parsed = F.get("_texts", len(field_names)).eqNullSafe("")
    for name in field_names:
        is_parsed &= F.col(name).isNotNull()
    return (
        matched.withColumns(typed_fields)
        .withColumn("parsed", is_parsed)
        .withColumns(
            {name: F.when(F.col("parsed"), F.col(name)) for name in field_names}
        )
        .drop("_texts")
    )


def parse_console_lines(lines: DataFrame) -> DataFrame:
    """Parse console lines and extract ``code`` from the ``k`` field of the JSON payload.

    If the payload is malformed or ``k`` is not a 32-bit integer, ``code`` is null but the line
    still counts as parsed.
    """
    payload = parse_json("payload", StructType([StructField("k", IntegerType())]))
    return (
        parse_log_lines(lines)
        .withColumn("payload", payload)
        .withColumn("code", F.when(is_well_formed("payload"), F.col("payload.k")))
        .drop("payload")
    )


def extract_template(
    line: ColumnOrName, masks: Sequence[tuple[str, str]] = MASKS
) -> Column:
    """Build a line's template by replacing every match of each mask with its placeholder."""
    template = as_column(line)
    for pattern, placeholder in masks:
        template = F.regexp_replace(template, pattern, placeholder)
    return template.alias("template")


def count_log_templates(
    lines: DataFrame, masks: Sequence[tuple[str, str]] = MASKS
) -> DataFrame:
    """Count the non-null lines per template, with the lowest ``event_id`` as an example."""
    return (
        lines.filter(F.col("line").isNotNull())
        .groupBy(extract_template("line", masks))
        .agg(F.count("*").alias("n_lines"), F.min("event_id").alias("first_event_id"))
    )


def template_daily_trend(
    lines: DataFrame,
    min_lines: int,
    factor: int,
    masks: Sequence[tuple[str, str]] = MASKS,
) -> DataFrame:
    """Count lines per template and arrival date, flagging new and spiking templates.

    A spike is at least ``min_lines`` and more than ``factor`` times the prior week's daily mean.
    """
    daily_counts = (
        lines.filter(F.col("line").isNotNull())
        .groupBy(extract_template("line", masks), utc_date("received_at").alias("day"))
        .agg(F.count("*").alias("n_lines"))
    )
    window_spec = Window.partitionBy("template").orderBy("day_number")
    n_lines = F.col("n_lines")
    n_prior_week = F.col("n_prior_week")
    return (
        daily_counts.withColumn("day_number", F.unix_date("day"))
        .select(
            *daily_counts.columns,
            zero_if_null(F.sum(n_lines).over(window_spec.rangeBetween(-7, -1))).alias(
                "n_prior_week"
            ),
            (F.row_number().over(window_spec) == 1).alias("is_new"),
        )
        .withColumn(
            "is_spike", (n_lines >= min_lines) & (7 * n_lines > factor * n_prior_week)
        )
    )


def compute_template_failure_lift(
    parsed_lines: DataFrame,
    failures: DataFrame,
    label_range: LabelRange = NEXT_WEEK_RANGE,
    masks: Sequence[tuple[str, str]] = MASKS,
) -> DataFrame:
    """Compute each template's lift: its subsequent failure rate relative to that of all lines."""
    lines = parsed_lines.select("device_id", "ts", extract_template("line", masks))
    template_counts = materialize(
        label_rows(lines, failures, label_range, at="ts")
        .groupBy("template")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("device_id").alias("n_devices"),
            F.sum("label").alias("n_precursors"),
        )
    )
    base_rate = template_counts.select(
        F.sum("n_precursors") / F.sum("n_lines")
    ).scalar()
    failure_rate = F.col("n_precursors") / F.col("n_lines")
    return template_counts.withColumn("lift", F.try_divide(failure_rate, base_rate))
