"""Read CSV, JSON Lines and Parquet log files with a fixed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from faultcast.functions.text import (
    is_well_formed,
    parse_csv,
    parse_json,
    parse_number,
    parse_utc_timestamp,
)

CORRUPT_RECORD = "_corrupt_record"
LINE = "_line"

# Maps each text format to (parser, types that need strict conversion, raw type to parse them as).
# Spark's own conversion is too permissive: it accepts a JSON number as a timestamp, any JSON value
# as a string, and a CSV value of 72F as 72.
_TEXT_FORMATS = {
    "csv": (parse_csv, (TimestampType, NumericType), StringType()),
    "json": (parse_json, (TimestampType, StringType), VariantType()),
}


def read_logs(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read ``csv``, ``json`` or ``parquet`` files as the schema's columns and ``_corrupt_record``.

    A malformed text line does not fail the read: it is returned unchanged in ``_corrupt_record``,
    with every other column null.
    """
    reader = spark.readStream if streaming else spark.read
    if fmt == "parquet":
        df = reader.schema(schema).parquet(path)
        return df.withColumn(CORRUPT_RECORD, F.lit(None).cast("string"))
    # The csv and json sources validate only the columns that a query selects, so whether a line is
    # malformed would depend on the query. Parsing whole lines keeps validation consistent.
    return decode_lines(reader.text(path), schema, fmt).drop(LINE)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Append the ``line`` column to ``path`` as text, skipping blank and multi-line values."""
    line = F.col("line")
    single_lines_df = lines_df.filter(
        line.rlike(r"\S") & ~line.contains("\n") & ~line.contains("\r")
    )
    single_lines_df.select("line").write.mode("append").text(path)


def decode_lines(lines_df: DataFrame, schema: StructType, fmt: str) -> DataFrame:
    """Parse text rows into the columns of :func:`read_logs`, keeping the raw text in ``_line``."""
    if fmt not in _TEXT_FORMATS:
        raise ValueError(f"unknown log format {fmt!r}")
    parse, strict_types, raw_type = _TEXT_FORMATS[fmt]
    strict_fields = [
        field for field in schema if isinstance(field.dataType, strict_types)
    ]
    raw_schema = StructType(
        [
            StructField(field.name, raw_type) if field in strict_fields else field
            for field in schema
        ]
    )
    # Exploding a one-element array keeps Catalyst from inlining the parser into later filters.
    records_df = lines_df.select(
        F.col("value").alias(LINE),
        F.explode(F.array(parse("value", raw_schema))).alias("record"),
    )

    values = {name: F.col("record")[name] for name in schema.names}
    well_formed = is_well_formed("record")
    for field in strict_fields:
        raw_value = values[field.name]
        text = _extract_json_string(raw_value) if fmt == "json" else raw_value
        typed_value = _convert_field(text, field.dataType)
        well_formed &= raw_value.cast("string").isNull() | typed_value.isNotNull()
        values[field.name] = typed_value

    return records_df.withColumn("well_formed", well_formed).select(
        *(
            F.when(F.col("well_formed"), value).alias(name)
            for name, value in values.items()
        ),
        F.when(~F.col("well_formed"), F.col(LINE)).alias(CORRUPT_RECORD),
        LINE,
    )


def _convert_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return parse_number(text, data_type)
    return parse_utc_timestamp(text) if data_type == TimestampType() else text


def _extract_json_string(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))
