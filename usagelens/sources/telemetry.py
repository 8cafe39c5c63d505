"""Parquet readers for the raw telemetry export and the person tables.

Schemas are declared, never inferred: a scan reads only the columns a plan needs
(Parquet column pruning) and filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("distinct_id", T.StringType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("prop_lib", T.StringType()),
        T.StructField("prop_os", T.StringType()),
        T.StructField("prop_device_type", T.StringType()),
        T.StructField("prop_geoip_country_code", T.StringType()),
        T.StructField("prop_browser", T.StringType()),
        T.StructField("prop_session_id", T.StringType()),
        T.StructField("prop_legacy_session_id", T.StringType()),
        T.StructField("prop_credits_used", T.DoubleType()),
        T.StructField("prop_credit_amount", T.DoubleType()),
        T.StructField("prop_surface", T.StringType()),
        T.StructField("prop_tool_name", T.StringType()),
        T.StructField("prop_python_runtime", T.StringType()),
        T.StructField("prop_python_version", T.StringType()),
        T.StructField("prop_sent_at", T.StringType()),
        T.StructField("prop_current_url", T.StringType()),
        T.StructField("prop_error_message", T.StringType()),
        T.StructField("prop_retry_count", T.LongType()),
        T.StructField("prop_legacy_flag", T.StringType()),
    ]
)

PERSONS_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("is_identified", T.BooleanType()),
        T.StructField("plan", T.StringType()),
        T.StructField("initial_referring_domain", T.StringType()),
    ]
)

PERSON_DISTINCT_IDS_SCHEMA = T.StructType(
    [
        T.StructField("distinct_id", T.StringType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table of a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event export, one row per captured event (repeats included)."""
    return read_table(spark, data_dir, "telemetry", TELEMETRY_SCHEMA)


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons", PERSONS_SCHEMA)


def read_person_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_distinct_ids", PERSON_DISTINCT_IDS_SCHEMA)
