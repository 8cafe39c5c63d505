"""Incremental load jobs: batch merges of the export by ingestion time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.plans.common import raw_telemetry
from usagelens.session import run_dir
from usagelens.streaming import incremental as INC


def monthly_cuts(raw: DataFrame) -> list[dt.datetime]:
    """Calendar-month starts strictly inside the export's ingestion-time range."""
    lo, hi = raw.agg(F.min("inserted_at"), F.max("inserted_at")).first()
    if lo is None:
        return []
    cuts = []
    y, m = lo.year, lo.month
    while True:
        m += 1
        if m == 13:
            y, m = y + 1, 1
        cut = dt.datetime(y, m, 1)
        if cut > hi.replace(tzinfo=None):
            break
        cuts.append(cut)
    return cuts


def incremental_event_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export in monthly ingestion batches into the canonical event table."""
    raw = raw_telemetry(spark, data_dir)
    state = run_dir(spark, "incremental_events")
    INC.load_batches(spark, raw, monthly_cuts(raw), state)
    ev = INC.events_table(spark, state)
    return ev


def incremental_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the user table current batch by batch, recomputing only touched persons."""
    raw = raw_telemetry(spark, data_dir)
    state = run_dir(spark, "incremental_users")
    INC.load_batches(spark, raw, monthly_cuts(raw), state, with_users=True)
    return INC.users_table(spark, state)
