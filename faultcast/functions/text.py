"""Strict parsers from log text to typed values. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from faultcast.functions.numbers import ColumnOrName, as_column

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}"
_INTEGER_PATTERN = r"[+-]?\d+"
_REAL_PATTERN = r"[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Inf(?:inity)?)|NaN"

_CORRUPT_RECORD_COLUMN = "_reject"
_CSV_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, "escape": '"'}
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss.SSSSSS`` string as a UTC timestamp."""
    text = as_column(text)
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), timestamp)


def parse_number(text: Column, data_type: NumericType) -> Column:
    """Parse a plain ASCII number.

    Without the pattern check, the JVM would also accept ``72F``, ``0x1p3`` and non-ASCII digits.
    """
    pattern = _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _REAL_PATTERN
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_csv(line: ColumnOrName, schema: StructType) -> Column:
    """Parse a CSV line into a struct. Validate it with :func:`is_well_formed`."""
    return F.from_csv(
        line, _with_corrupt_record_field(schema).simpleString(), _CSV_OPTIONS
    )


def parse_json(text: ColumnOrName, schema: StructType) -> Column:
    """Parse exactly one JSON object into a struct. Validate it with :func:`is_well_formed`."""
    # from_json stops after the first value, so also parse the text as the body of an array
    # to detect trailing content.
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.from_json(
        F.when(is_single_value, as_column(text)),
        _with_corrupt_record_field(schema),
        _JSON_OPTIONS,
    )


def is_well_formed(record: ColumnOrName) -> Column:
    """Return whether :func:`parse_csv` or :func:`parse_json` parsed the record successfully."""
    record = as_column(record)
    return record.isNotNull() & record[_CORRUPT_RECORD_COLUMN].isNull()


def _with_corrupt_record_field(schema: StructType) -> StructType:
    return StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
