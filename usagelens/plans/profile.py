"""Profiling and ingest-advice jobs over the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import ingest as I
from usagelens.operators import profile as P
from usagelens.operators.events import RAW_COLUMNS, normalize_events
from usagelens.plans.common import canonical_events, raw_telemetry, sql_ts, with_events
from usagelens.session import run_dir
from usagelens.sources import TELEMETRY_SCHEMA
from usagelens.sources.csv import read_exact_csv, write_exact_csv
from usagelens.sources.telemetry import table_path

TOP_VALUE_COLUMNS: tuple[str, ...] = (
    "prop_lib",
    "prop_os",
    "prop_device_type",
    "prop_geoip_country_code",
    "prop_browser",
    "prop_surface",
)
TIME_COLUMNS: tuple[str, ...] = ("timestamp", "created_at", "inserted_at", "prop_sent_at")
PROFILE_COLUMNS = ("column", "dtype", "nulls", "null_pct", "cardinality")


def _profile(spark: SparkSession, data_dir: str):
    raw = raw_telemetry(spark, data_dir)
    return raw, P.column_profile(raw)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir)[1].select(*PROFILE_COLUMNS)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, prof = _profile(spark, data_dir)
    return P.table_summary(raw, prof)


def missing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_ranking(_profile(spark, data_dir)[1])


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, prof = _profile(spark, data_dir)
    return P.category_dictionary(raw, prof)


def event_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.event_frequency(canonical_events(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_values(raw_telemetry(spark, data_dir), TOP_VALUE_COLUMNS)


def identity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.identity_profile(_profile(spark, data_dir)[1])


def time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.time_ranges(raw_telemetry(spark, data_dir), TIME_COLUMNS)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.numeric_summary(raw_telemetry(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.preview_rows(canonical_events(spark, data_dir))


def column_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.column_advice(_profile(spark, data_dir)[1])


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, prof = _profile(spark, data_dir)
    return I.drop_sparse_columns(raw, prof)


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.narrow_numeric_types(raw_telemetry(spark, data_dir))


def flag_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.flag_sparse_columns(_profile(spark, data_dir)[1])


def ingest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored export against the canonical events written from it."""
    cleaned = run_dir(spark, "ingest_comparison")
    canonical_events(spark, data_dir).write.mode("errorifexists").parquet(cleaned)
    return I.ingest_comparison(spark, table_path(data_dir, "telemetry"), cleaned)


def advised_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV, then load it by the advice drawn from that CSV alone."""
    out = run_dir(spark, "advised_csv_ingest")
    write_exact_csv(raw_telemetry(spark, data_dir), f"{out}/csv")
    return load_by_advice(spark, f"{out}/csv", out)


def load_by_advice(spark: SparkSession, csv: str, out: str) -> DataFrame:
    """Profile a CSV export, reload its useful columns with proper types, and build canonical events.

    Written to ``out``: the advice per column, the typed reload and the canonical events. The two
    large tables are compressed with zstd, which takes fewer bytes than Spark's default.
    """
    export = read_exact_csv(spark, csv, TELEMETRY_SCHEMA)
    I.column_advice(P.column_profile(export, at_once=len(export.columns))).write.mode("errorifexists").parquet(f"{out}/advice")
    advice = {r["column"]: r["action"] for r in spark.read.parquet(f"{out}/advice").collect()}
    I.apply_advice(export, advice, keep=RAW_COLUMNS).write.mode("errorifexists").parquet(f"{out}/reload", compression="zstd")
    normalize_events(spark.read.parquet(f"{out}/reload")).write.mode("errorifexists").parquet(f"{out}/events", compression="zstd")
    return spark.read.parquet(f"{out}/events")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the view ``telemetry``), generated from the declared schema.

_FIELDS = [(f.name, f.dataType.simpleString()) for f in TELEMETRY_SCHEMA.fields]


def _profile_sql() -> str:
    parts = [
        f"SELECT '{n}' AS \"column\", '{t}' AS dtype, count(*) - count({n}) AS nulls, "
        f"round_even(100.0 * (count(*) - count({n})) / count(*), 2) AS null_pct, "
        f"count(DISTINCT {n}) AS cardinality, count(*) AS rows FROM telemetry"
        for n, t in _FIELDS
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_CTE = f"WITH prof AS (\n{_profile_sql()}\n)\n"

COLUMN_PROFILE_SQL = PROFILE_CTE + 'SELECT "column", dtype, nulls, null_pct, cardinality FROM prof'

MISSING_RANKING_SQL = PROFILE_CTE + """
SELECT "column", nulls, null_pct FROM prof WHERE nulls > 0 ORDER BY nulls DESC, "column" LIMIT 20"""

FLAG_SPARSE_COLUMNS_SQL = PROFILE_CTE + """
SELECT "column", null_pct FROM prof WHERE null_pct > 50 AND null_pct <= 80 ORDER BY null_pct DESC, "column" """

COLUMN_ADVICE_SQL = PROFILE_CTE + """
SELECT "column",
  CASE WHEN null_pct > 80 THEN 'drop'
       WHEN "column" IN ('timestamp', 'created_at', 'inserted_at') OR dtype = 'timestamp'
            OR (dtype = 'string' AND ("column" LIKE '%sent\\_at' ESCAPE '\\' OR "column" LIKE '%initialization\\_time' ESCAPE '\\'
                                      OR "column" LIKE '%last\\_posthog\\_reset' ESCAPE '\\')) THEN 'timestamp'
       WHEN dtype = 'string' AND cardinality <= 200 THEN 'categorical'
       ELSE 'keep' END AS action
FROM prof"""

IDENTITY_PROFILE_SQL = PROFILE_CTE + """
SELECT "column", cardinality AS uniques, nulls,
       rows / greatest((SELECT cardinality FROM prof WHERE "column" = 'distinct_id'), 1) AS rows_per_id
FROM prof WHERE lower("column") LIKE '%user%' OR lower("column") LIKE '%person%' OR lower("column") LIKE '%distinct%'"""

TABLE_SUMMARY_SQL = PROFILE_CTE + """
, types AS (SELECT 'columns_' || dtype AS metric, CAST(count(*) AS DOUBLE) AS value FROM prof GROUP BY dtype)
SELECT 'rows' AS metric, CAST(max(rows) AS DOUBLE) AS value FROM prof
UNION ALL SELECT 'columns', CAST(count(*) AS DOUBLE) FROM prof
UNION ALL SELECT * FROM types
UNION ALL SELECT 'distinct_events', CAST(max(cardinality) FILTER (WHERE "column" = 'event') AS DOUBLE) FROM prof
UNION ALL SELECT 'distinct_persons', CAST(max(cardinality) FILTER (WHERE "column" = 'person_id') AS DOUBLE) FROM prof
UNION ALL SELECT 'distinct_distinct_ids', CAST(max(cardinality) FILTER (WHERE "column" = 'distinct_id') AS DOUBLE) FROM prof
UNION ALL SELECT 'all_null_columns', CAST(count(*) FILTER (WHERE nulls = rows) AS DOUBLE) FROM prof
UNION ALL SELECT 'never_null_columns', CAST(count(*) FILTER (WHERE nulls = 0) AS DOUBLE) FROM prof"""

CATEGORY_DICTIONARY_SQL = (
    PROFILE_CTE
    + ", vals AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{n}' AS \"column\", {n} AS value FROM telemetry WHERE {n} IS NOT NULL"
        for n, t in _FIELDS
        if t == "string"
    )
    + """)
SELECT v."column", CASE WHEN length(v.value) > 80 THEN substr(v.value, 1, 77) || '...' ELSE v.value END AS value,
       p.cardinality, p.nulls
FROM vals v JOIN prof p ON p."column" = v."column" WHERE p.cardinality BETWEEN 1 AND 200"""
)

EVENT_FREQUENCY_SQL = with_events("""
SELECT event, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM ev) AS pct FROM ev GROUP BY event""")

TOP_VALUES_SQL = (
    "WITH long AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM telemetry" for c in TOP_VALUE_COLUMNS)
    + """)
, c AS (SELECT "column", value, count(*) AS n,
               row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value ASC NULLS FIRST) AS r
        FROM long GROUP BY 1, 2)
SELECT "column", value, n, 100.0 * n / (SELECT count(*) FROM telemetry) AS pct FROM c WHERE r <= 10"""
)

TIME_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", min(p) AS min, max(p) AS max, count(*) - count(p) AS nulls, "
    f"CASE WHEN count(p) > 0 THEN 'ok' ELSE 'unparseable' END AS status "
    f"FROM (SELECT {expr} AS p FROM telemetry) t"
    for c, expr in [
        ("timestamp", sql_ts("timestamp")),
        ("created_at", sql_ts("created_at")),
        ("inserted_at", "CAST(inserted_at AT TIME ZONE 'UTC' AS TIMESTAMP)"),
        ("prop_sent_at", sql_ts("prop_sent_at")),
    ]
)

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"column\", count({n}) AS count, avg({n}) AS mean, stddev_samp({n}) AS std, "
    f"CAST(min({n}) AS DOUBLE) AS min, quantile_cont({n}, 0.25) AS p25, quantile_cont({n}, 0.5) AS p50, "
    f"quantile_cont({n}, 0.75) AS p75, quantile_cont({n}, 0.95) AS p95, CAST(max({n}) AS DOUBLE) AS max, "
    f"100.0 * (count(*) - count({n})) / count(*) AS null_pct FROM telemetry"
    for n, t in _FIELDS
    if t in ("double", "bigint")
)

NARROW_NUMERIC_TYPES_SQL = "\nUNION ALL\n".join(
    (
        f"SELECT '{n}' AS \"column\", '{t}' AS old_type, "
        + (
            f"CASE WHEN min({n}) >= -128 AND max({n}) <= 127 THEN 'tinyint' "
            f"WHEN min({n}) >= -32768 AND max({n}) <= 32767 THEN 'smallint' "
            f"WHEN min({n}) >= -2147483648 AND max({n}) <= 2147483647 THEN 'int' ELSE 'bigint' END"
            if t == "bigint"
            else "'float'"
        )
        + f" AS new_type, CAST(min({n}) AS DOUBLE) AS min_value, CAST(max({n}) AS DOUBLE) AS max_value FROM telemetry"
    )
    for n, t in _FIELDS
    if t in ("double", "bigint")
)

DROP_SPARSE_COLUMNS_SQL = "SELECT uuid, event, distinct_id, person_id, timestamp, inserted_at FROM telemetry"

PREVIEW_ROWS_SQL = with_events("SELECT * FROM ev ORDER BY ts ASC NULLS LAST, uuid ASC LIMIT 5")

ADVISED_CSV_INGEST_SQL = with_events("SELECT * FROM ev")
