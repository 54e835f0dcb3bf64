"""Fixed schemas for the fleet feeds. Each stream shares the schema of its stored table.

``ts`` is the event time set by the sender and ``received_at`` is the arrival time set by the
collector. A redelivered row is an exact duplicate, including ``received_at``. All columns are
nullable except row identifiers and ``received_at``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_INT = IntegerType()
_REAL = DoubleType()
_TEXT, _TIME = StringType(), TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DEVICES = _build_schema(
    device_id=_ID, model=_TEXT, site=_INT, observed_from=_TIME, observed_to=_TIME
)
MEMORY_ERRORS = _build_schema(
    event_id=_ID,
    device_id=_ID,
    ts=_TIME,
    dimm=_INT,
    bank=_INT,
    row_id=_INT,
    col_id=_INT,
    received_at=_TIME,
)
TELEMETRY = _build_schema(
    event_id=_ID,
    device_id=_ID,
    ts=_TIME,
    kind=_TEXT,
    value=_REAL,
    code=_INT,
    received_at=_TIME,
)
CONTROLLER_EVENTS = _build_schema(
    event_id=_ID,
    device_id=_ID,
    ts=_TIME,
    kind=_TEXT,
    code=_INT,
    sensor=_TEXT,
    received_at=_TIME,
)
LOG_LINES = _build_schema(event_id=_ID, line=_TEXT, received_at=_TIME)
EXPORT_LINES = _build_schema(line_id=_ID, fmt=_TEXT, line=_TEXT)
FAILURES = _build_schema(failure_id=_ID, device_id=_ID, ts=_TIME, received_at=_TIME)
RISK_SCORES = _build_schema(device_id=_ID, t=_TIME, score=_REAL, received_at=_TIME)
POWER_EVENTS = _build_schema(
    event_id=_ID,
    device_id=_ID,
    ts=_TIME,
    volts=_REAL,
    duration_ms=_INT,
    received_at=_TIME,
)
FAILURE_FINDINGS = _build_schema(
    finding_id=_ID, failure_id=_ID, cause=_TEXT, received_at=_TIME
)
REPAIRS = _build_schema(
    repair_id=_ID,
    device_id=_ID,
    ts=_TIME,
    action=_TEXT,
    dimm=_INT,
    failure_id=_ID,
    received_at=_TIME,
)

# One line of an uploaded CSV or JSON export.
EXPORT_RECORD = _build_schema(
    event_id=_ID, device_id=_ID, ts=_TIME, kind=_TEXT, value=_REAL, code=_INT
)

# General-purpose tables that `adapters` maps to the fleet schemas.
EVENTS = _build_schema(
    event_id=_ID, ts=_TIME, user_id=_ID, event_type=_TEXT, value=_REAL, props=_TEXT
)
CUSTOMER = _build_schema(c_custkey=_ID, c_nationkey=_INT, c_mktsegment=_TEXT)

FLEET_TABLES = {
    "devices": DEVICES,
    "memory_errors": MEMORY_ERRORS,
    "telemetry": TELEMETRY,
    "controller_events": CONTROLLER_EVENTS,
    "log_lines": LOG_LINES,
    "export_lines": EXPORT_LINES,
    "failures": FAILURES,
    "risk_scores": RISK_SCORES,
    "power_events": POWER_EVENTS,
    "failure_findings": FAILURE_FINDINGS,
    "repairs": REPAIRS,
}
TABLES = FLEET_TABLES | {"events": EVENTS, "customer": CUSTOMER}

# Key columns for each level of the memory hierarchy.
MODULE_KEYS = ("device_id", "dimm")
BANK_KEYS = (*MODULE_KEYS, "bank")
MEMORY_ROW_KEYS = (*BANK_KEYS, "row_id")
MEMORY_COLUMN_KEYS = (*BANK_KEYS, "col_id")
CELL_KEYS = (*BANK_KEYS, "row_id", "col_id")
