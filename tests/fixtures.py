"""Small hand-made telemetry tables with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from usagelens.sources import TELEMETRY_SCHEMA

# Boundary cases, one row per event: (uuid, person, created_at text, event time text,
# event, os, country, session, credits). "bad" is an unparseable time.
BOUNDARY_ROWS = [
    ("01", "a", "2025-09-01 00:00:00", "2025-09-01 00:00:00", "sign_in", "Windows", None, "a1", None),
    ("02", "a", "2025-09-01 00:00:00", "2025-09-08 00:00:00", "run_block", "Linux", "US", "a2", 1.5),
    ("03", "b", "2025-09-01 00:00:00", "2025-09-08 00:00:00.000001", "block_create", "Linux", "IE", "b1", None),
    ("04", "c", "2025-09-01 00:00:00", "2025-08-31 12:00:00", "canvas_create", "iOS", "IN", None, None),
    ("05", "d", "2025-09-01 00:00:00", "2025-09-02 00:00:00", "agent_message", "Linux", "GB", "d1", 2.0),
    ("06", "d", "2025-09-01 00:00:00", "2025-11-10 00:00:00", "application_open", "Linux", "GB", "d2", None),
    ("07", "d", "2025-09-01 00:00:00", "2025-11-10 00:00:00", "files_upload", "Linux", "GB", "d3", 0.5),
    ("08", "d", "2025-09-01 00:00:00", "2025-11-20 00:00:00", "sign_in", "Linux", "GB", "d4", None),
    ("09", "e", "2025-11-12 00:00:00", "2025-11-12 00:00:01", "sign_in", None, None, "e1", None),
    ("10", "f", "bad", "bad", "sign_in", None, None, None, None),
]


def telemetry_frame(spark: SparkSession, rows) -> DataFrame:
    """Raw-export rows in the telemetry layout; unnamed columns are null."""
    names = [f.name for f in TELEMETRY_SCHEMA.fields]
    out = []
    for uuid, person, created, ts, event, os_, country, session, credits in rows:
        rec = dict.fromkeys(names)
        rec.update(
            uuid=uuid,
            person_id=person,
            distinct_id=f"d-{person}",
            created_at=created,
            timestamp=ts,
            event=event,
            prop_os=os_,
            prop_geoip_country_code=country,
            prop_session_id=session,
            prop_credits_used=credits,
            prop_lib="web",
            inserted_at=dt.datetime(2026, 1, 1),
        )
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, TELEMETRY_SCHEMA)
