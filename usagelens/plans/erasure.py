"""The erasure job: write the export and both person tables without deleted persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.erasure import erased_client_ids, erased_persons, without_erased
from usagelens.plans.common import raw_telemetry
from usagelens.session import run_dir
from usagelens.sources import read_person_distinct_ids, read_persons


def erase_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry rows that stay, with every repeat and all columns.

    Written to a new folder: ``erased_persons`` and ``erased_client_ids``, which later loads
    are checked against (see :func:`accept_rows`), the three tables without the erased, and
    ``report`` with the removed rows of each table.
    """
    return erase_into(spark, data_dir, run_dir(spark, "erase_persons"))


def erase_into(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    versions = read_person_distinct_ids(spark, data_dir)
    erased_persons(versions).write.parquet(f"{out}/erased_persons")
    erased_client_ids(versions, spark.read.parquet(f"{out}/erased_persons")).write.parquet(f"{out}/erased_client_ids")
    tables = {"telemetry": raw_telemetry(spark, data_dir), "persons": read_persons(spark, data_dir), "person_distinct_ids": versions}
    removed = []
    for name, rows in tables.items():
        accept_rows(spark, rows, out).write.parquet(f"{out}/{name}")
        removed.append((name, rows.count() - spark.read.parquet(f"{out}/{name}").count()))
    spark.createDataFrame(removed, "table string, removed_rows long").coalesce(1).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/telemetry")


def accept_rows(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Rows of any of the tables, now or later, without those of persons erased into ``out``."""
    return without_erased(rows, *(spark.read.parquet(f"{out}/{x}") for x in ("erased_persons", "erased_client_ids"))).select(rows.columns)


# Reference SQL (DuckDB over the three views).
ERASE_PERSONS_SQL = """
WITH gone AS (
  SELECT DISTINCT person_id FROM (
    SELECT *, row_number() OVER (PARTITION BY distinct_id ORDER BY version DESC) AS r FROM person_distinct_ids) v
  WHERE r = 1 AND is_deleted)
, ids AS (SELECT DISTINCT distinct_id FROM person_distinct_ids WHERE person_id IN (SELECT person_id FROM gone))
SELECT * REPLACE (CAST(inserted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS inserted_at) FROM telemetry t
WHERE NOT EXISTS (SELECT 1 FROM gone WHERE gone.person_id = t.person_id)
  AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.distinct_id = t.distinct_id)"""
