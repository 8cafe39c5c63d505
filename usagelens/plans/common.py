"""Shared loading steps of the jobs, and the reference SQL fragment for canonical events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.events import normalize_events
from usagelens.session import ensure_utc
from usagelens.sources import read_telemetry


def raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_telemetry(spark, data_dir)


def canonical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical event table derived from the raw export of ``data_dir``."""
    return normalize_events(raw_telemetry(spark, data_dir))


# Reference SQL (DuckDB) over a view named ``telemetry``: the canonical events, one row per
# uuid with a usable person. Other reference queries build on it as the CTE ``ev``.
_TS_FORM = (
    r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?"
    r"|T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z)$"
)


def _sql_ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_TS_FORM}') THEN "
        f"try_cast(regexp_replace(replace({col}, 'T', ' '), '(Z|\\+00:00)$', '') AS TIMESTAMP) END"
    )


def _sql_clean(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR trim({col}) = '' OR lower(trim({col})) IN ('nan', 'none', 'null') "
        f"THEN NULL ELSE {col} END"
    )


CLEANED_EVENTS_SQL = f"""
SELECT uuid,
       {_sql_clean('person_id')} AS person_id,
       {_sql_clean('distinct_id')} AS distinct_id,
       {_sql_ts('created_at')} AS created_at,
       {_sql_ts('timestamp')} AS ts,
       event,
       {_sql_clean('prop_lib')} AS lib,
       {_sql_clean('prop_os')} AS os,
       {_sql_clean('prop_geoip_country_code')} AS country,
       {_sql_clean('prop_device_type')} AS device,
       {_sql_clean('prop_session_id')} AS session_id,
       CAST(prop_credits_used AS DOUBLE) AS credits,
       CAST(inserted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS inserted_at
FROM telemetry
"""

# Order among the copies of a uuid, nulls last; the first copy is kept whole.
COPY_ORDER_SQL = "inserted_at, person_id, distinct_id, created_at, ts, event, lib, os, country, device, session_id, credits"

CANONICAL_EVENTS_SQL = f"""
SELECT * EXCLUDE (copy) FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY {COPY_ORDER_SQL}) AS copy
  FROM ({CLEANED_EVENTS_SQL}) c WHERE person_id IS NOT NULL) r
WHERE copy = 1
"""


def with_events(body: str) -> str:
    """Prefix a reference query with the canonical events as the CTE ``ev``."""
    return f"WITH ev AS ({CANONICAL_EVENTS_SQL})\n{body}"


def sql_ts(col: str) -> str:
    """Reference SQL expression parsing one text time column by the accepted forms."""
    return _sql_ts(col)
