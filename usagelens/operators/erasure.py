"""Erase persons who were deleted, with everything stored under their client ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def erased_persons(distinct_ids: DataFrame) -> DataFrame:
    """Persons (person_id) for whom the latest version of some client id records a deletion."""
    latest = distinct_ids.groupBy("distinct_id").agg(F.max(F.struct("version", "is_deleted", "person_id")).alias("last"))
    return latest.where("last.is_deleted").select("last.person_id").distinct()


def erased_client_ids(distinct_ids: DataFrame, persons: DataFrame) -> DataFrame:
    """Client ids (distinct_id) that any version, old or new, maps to one of the persons."""
    return distinct_ids.join(persons, "person_id", "left_semi").select("distinct_id").distinct()


def without_erased(rows: DataFrame, persons: DataFrame, client_ids: DataFrame) -> DataFrame:
    """The rows that belong to none of the persons, neither by person_id nor by distinct_id.

    Takes tables with one of these columns or both; nulls belong to nobody. Rows that arrive
    after an erasure pass through here too, so that erased persons don't come back.
    """
    for ids in (persons, client_ids):
        if ids.columns[0] in rows.columns:
            rows = rows.join(ids, ids.columns[0], "left_anti")
    return rows
