"""Data-quality reports: ingestion delay and repeats, sign-up anchors against persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DAY_MICROS
from usagelens.functions.columns import micros_between


def late_arrival_report(parsed: DataFrame) -> DataFrame:
    """Per UTC event day: rows, distinct uuids, repeats, late (> 1 day) uuids, max delay.

    ``parsed`` has uuid, ts and inserted_at for every raw row. Rows are first reduced per
    uuid and day, then per day. A uuid's delay counts from its earliest ingestion, even if
    that copy carries another day.
    """
    dated = parsed.where(F.col("ts").isNotNull())
    per_uuid = dated.groupBy("uuid", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("inserted_at").alias("first_in"), F.min("ts").alias("ts")
    )
    per_uuid = per_uuid.withColumn("first_in", F.min("first_in").over(Window.partitionBy("uuid")))
    delay = micros_between("first_in", "ts")
    return per_uuid.groupBy("day").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeat_rows"),
        F.count_if(delay > DAY_MICROS).alias("late_1d"),
        F.max(delay / 3_600_000_000.0).alias("max_delay_hours"),
    )


def signup_consistency_check(anchor: DataFrame, persons: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """Persons without events, event persons unknown to the person table, and mismatches."""
    p = persons.select("person_id", "created_at", F.lit(True).alias("_in_persons"))
    a = anchor.select("person_id", "signup_dt", F.lit(True).alias("_in_events"))
    j = a.join(p, "person_id", "full_outer")
    diff = F.abs(micros_between("signup_dt", "created_at"))
    status = (
        F.when(F.col("_in_events").isNull(), F.lit("no_events"))
        .when(F.col("_in_persons").isNull(), F.lit("unknown_person"))
        .when(F.col("signup_dt").isNull() | (diff > int(tolerance_s * 1_000_000)), F.lit("mismatch"))
    )
    return j.select("person_id", status.alias("status"), "signup_dt", "created_at").where(F.col("status").isNotNull())
