"""Explicit table schemas. No schema is inferred, and all timestamps are timezone-naive UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the columns given as keyword arguments."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base.fields if base else []), *new_fields])


ORGANIZATIONS = schema(
    organization_id=LONG, organization_name=STRING, created_at=TIMESTAMP_NTZ
)
EMISSIONS = schema(
    emission_id=LONG,
    organization_id=LONG,
    recorded_at=TIMESTAMP_NTZ,
    emission_value=DOUBLE,
)
STORED_TOTALS = schema(organization_id=LONG, month_key=STRING, total_emissions=DOUBLE)
SUBMISSIONS = schema(submission_id=LONG, received_at=TIMESTAMP_NTZ, body=STRING)
TOPIC_MESSAGES = schema(
    partition_id=LONG, message_offset=LONG, appended_at=TIMESTAMP_NTZ, payload=STRING
)
REJECTED_MESSAGES = schema(TOPIC_MESSAGES, reason=STRING)
CONSUMER_COMMITS = schema(
    partition_id=LONG,
    consumer_group=STRING,
    next_offset=LONG,
    committed_at=TIMESTAMP_NTZ,
)
LOAD_RUNS = schema(
    run_id=LONG,
    started_at=TIMESTAMP_NTZ,
    number_of_messages=LONG,
    organization_ids=ArrayType(LONG),
)
SEND_LOG = schema(
    run_id=LONG, seq=LONG, finished_at=TIMESTAMP_NTZ, ok=BOOLEAN, error_text=STRING
)
EMISSION_IMPORTS = schema(
    line_id=LONG,
    emission_id=LONG,
    organization_id=LONG,
    recorded_at=TIMESTAMP_NTZ,
    emission_value=DOUBLE,
)
ORGANIZATION_ROSTER = schema(organization_id=LONG, organization_name=STRING)
ORGANIZATION_CHANGES = schema(
    change_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    change_kind=STRING,
    organization_id=LONG,
    new_organization_id=LONG,
)

TABLES = {
    "organizations": ORGANIZATIONS,
    "emissions": EMISSIONS,
    "stored_totals": STORED_TOTALS,
    "submissions": SUBMISSIONS,
    "topic_messages": TOPIC_MESSAGES,
    "consumer_commits": CONSUMER_COMMITS,
    "load_runs": LOAD_RUNS,
    "send_log": SEND_LOG,
    "emission_imports": EMISSION_IMPORTS,
    "organization_roster": ORGANIZATION_ROSTER,
    "organization_changes": ORGANIZATION_CHANGES,
}

TOTALS_KEY = ["organization_id", "month_key"]
MESSAGE_KEY = ["partition_id", "message_offset"]
# Join key between messages and raw rows. A message carries no other fields of a reading.
READING_KEY = ["organization_id", "emission_value"]
