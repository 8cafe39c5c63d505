"""The sharing job: an event export that outside analysts may hold."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.sharing import attribute_loss, shareable_events
from usagelens.plans.common import canonical_events
from usagelens.session import run_dir


def shareable_export(spark: SparkSession, data_dir: str, secret: bytes | None = None, min_persons: int = 5) -> DataFrame:
    """Write the shareable events and a report of how many lost their rare attributes.

    Pass the ``secret`` of an earlier export to get the same keys again. Without one, a new
    secret is drawn and forgotten, so no later export can be linked to this one.
    """
    out = run_dir(spark, "shareable_export")
    # Stored apart from the export, as these rows hold ids; the steps below read them several times.
    stored = run_dir(spark, "shareable_source")
    canonical_events(spark, data_dir).write.mode("errorifexists").parquet(stored)
    events = spark.read.parquet(stored)
    shareable_events(events, secret or secrets.token_bytes(32), min_persons).write.mode("errorifexists").parquet(f"{out}/events")
    attribute_loss(events, min_persons).coalesce(1).write.mode("errorifexists").json(f"{out}/report")
    return spark.read.parquet(f"{out}/events")
