"""Readers for the telemetry export and the person tables, with declared schemas."""

from usagelens.sources.telemetry import (
    PERSON_DISTINCT_IDS_SCHEMA,
    PERSONS_SCHEMA,
    TELEMETRY_SCHEMA,
    read_person_distinct_ids,
    read_persons,
    read_table,
    read_telemetry,
    table_path,
)

__all__ = [
    "PERSON_DISTINCT_IDS_SCHEMA",
    "PERSONS_SCHEMA",
    "TELEMETRY_SCHEMA",
    "read_person_distinct_ids",
    "read_persons",
    "read_table",
    "read_telemetry",
    "table_path",
]
