"""Incremental batch loads of the export into the canonical event and user tables.

Batches are the export rows between consecutive cut times of ``inserted_at``. Each
batch is normalised, merged into the event table by uuid, and recorded in a commit log
(``<state>/_commits``) only after its data is written. A restart skips committed
batches; rerunning one changes nothing. The user table is kept current from mergeable
per-user state: a batch's new events are aggregated on their own and merged into the
stored state of the persons they touch, written under the batch's sequence number;
readers take each person's latest state and derive recency from the latest event.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, AnalysisConfig
from usagelens.functions.columns import (
    depth_segment,
    event_zone,
    floor_days,
    lifecycle_stage,
    micros_between,
    month_start,
)
from usagelens.operators.events import CANONICAL_COLUMNS, clean_events, copy_order, dedupe_by_uuid
from usagelens.operators.users import MODAL_COLUMNS, USER_METRICS_COLUMNS
from usagelens.streaming.merge import append_new, append_rows, read_if_exists

EVENT_PART = "event_date"


def batch_bounds(cuts: Sequence[dt.datetime]) -> list[tuple[str, dt.datetime | None, dt.datetime | None]]:
    """(batch id, lower bound inclusive, upper bound exclusive) for sorted cut times."""
    edges = [None] + sorted(cuts) + [None]
    out = []
    for i in range(len(edges) - 1):
        out.append((f"b{i:04d}", edges[i], edges[i + 1]))
    return out


def select_batch(raw: DataFrame, lo, hi) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("inserted_at") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("inserted_at") < F.lit(hi))
    return raw.where(cond)


class CommitLog:
    """Committed batch ids with their application sequence, stored as JSON via Spark."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir}/_commits"

    def entries(self) -> dict[str, int]:
        """No entries only if nothing was committed yet; a log that can't be read is an error."""
        try:
            log = self.spark.read.schema("batch string, seq long").json(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        rows = log.collect()
        return {r["batch"]: int(r["seq"]) for r in rows}

    def commit(self, batch: str, seq: int) -> None:
        rec = json.dumps({"batch": batch, "seq": seq})
        self.spark.createDataFrame([(rec,)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.path}/batch={batch}")


def events_table(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The merged canonical events so far, one row per uuid (earliest ingestion)."""
    stored = read_if_exists(spark, f"{state_dir}/events")
    if stored is None:
        return None
    resolved = dedupe_by_uuid(stored.drop(EVENT_PART))
    return resolved.select(*CANONICAL_COLUMNS)


def canonical_batch(raw_batch: DataFrame) -> DataFrame:
    cleaned = clean_events(raw_batch).where(F.col("person_id").isNotNull())
    return dedupe_by_uuid(cleaned).withColumn(EVENT_PART, F.to_date("ts"))


def append_batch(spark: SparkSession, raw_batch: DataFrame, state_dir: str) -> None:
    """Merge one batch into the event table, reading only the event dates it touches."""
    rows = canonical_batch(raw_batch).persist()
    append_new(spark, rows, f"{state_dir}/events", ["uuid"], EVENT_PART, copy_order(CANONICAL_COLUMNS))
    rows.unpersist()


def merge_batch(spark: SparkSession, raw_batch: DataFrame, state_dir: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Normalise one batch and merge it into the event table.

    Returns (fresh, recompute): ``fresh`` holds the batch rows whose uuid was not in
    the table before (the increment of every per-user total), and ``recompute`` the
    persons whose stored event a batch row may displace (a uuid seen before arriving
    with an earlier ingestion time), whose totals must be rebuilt. Both are written
    under ``_staging/<key>`` before the table changes; a restart of the same attempt
    (same key) reuses them, so an append that happened before a stop is not lost.
    """
    path = f"{state_dir}/events"
    staged = f"{state_dir}/_staging/{key}"
    done_fresh = read_if_exists(spark, f"{staged}/fresh")
    done_redo = read_if_exists(spark, f"{staged}/recompute")
    rows = canonical_batch(raw_batch)
    if done_fresh is not None and done_redo is not None:
        append_new(spark, spark.read.parquet(f"{staged}/rows"), path, ["uuid"], EVENT_PART, copy_order(CANONICAL_COLUMNS))
        return done_fresh, done_redo
    rows.write.mode("overwrite").parquet(f"{staged}/rows")
    rows = spark.read.parquet(f"{staged}/rows")
    before = read_if_exists(spark, path)
    if before is None:
        new = fresh = rows
        recompute = rows.select("person_id").where(F.lit(False))
    else:
        # Ids alone are shuffled to find the few that are stored already.
        before.select("uuid").join(rows.select("uuid"), "uuid", "left_semi").distinct().write.mode("overwrite").parquet(f"{staged}/seen")
        ids = spark.read.parquet(f"{staged}/seen")
        seen = before.join(ids, "uuid", "left_semi").select("uuid", "person_id", "inserted_at")
        fresh = rows.join(ids, "uuid", "left_anti")
        earlier = rows.join(seen.groupBy("uuid").agg(F.min("inserted_at").alias("_have")), "uuid").where(
            F.col("inserted_at") < F.col("_have")
        ).drop("_have")
        new = fresh.unionByName(earlier)
        recompute = (
            earlier.select("person_id")
            .unionByName(seen.join(earlier.select("uuid"), "uuid", "left_semi").select("person_id"))
            .distinct()
        )
    recompute.write.mode("overwrite").parquet(f"{staged}/recompute")
    # Each person's rows stand together, so that the per-user totals are nearly done before their shuffle.
    fresh.hint("rebalance", "person_id").write.mode("overwrite").parquet(f"{staged}/fresh")
    append_rows(new, path, EVENT_PART)
    return spark.read.parquet(f"{staged}/fresh"), spark.read.parquet(f"{staged}/recompute")


def load_batches(
    spark: SparkSession,
    raw: DataFrame,
    cuts: Sequence[dt.datetime],
    state_dir: str,
    only: Sequence[str] | None = None,
    rerun: bool = False,
    with_users: bool = False,
    cfg: AnalysisConfig = DEFAULT,
) -> list[str]:
    """Apply the batches (or just ``only``) in order; return the ids applied this call."""
    log = CommitLog(spark, state_dir)
    done = log.entries()
    applied = []
    for batch_id, lo, hi in batch_bounds(cuts):
        if only is not None and batch_id not in only:
            continue
        if batch_id in done and not rerun:
            continue
        seq = max(done.values(), default=0) + 1
        rows = select_batch(raw, lo, hi)
        if with_users:
            fresh, recompute = merge_batch(spark, rows, state_dir, f"{batch_id}-{seq}")
            update_users(spark, state_dir, fresh, recompute, seq, cfg)
        else:
            append_batch(spark, rows, state_dir)
        log.commit(batch_id, seq)
        done[batch_id] = seq
        applied.append(batch_id)
    return applied


# ---------------------------------------------------------------------------------------
# Mergeable per-user state. Totals, extremes and small sets merge by sum, least/greatest
# and union; the usual attributes keep a count per (person, attribute, value).

STATE_COLUMNS = (
    "total_events",
    "events",
    "first_seen",
    "last_seen",
    "credits",
    "months",
    "signup_dt",
    "first_signal_ts",
    "zones",
)


def user_state(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    signal = F.col("event").isin(*cfg.signal_events)
    return ev.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.collect_set("event").alias("events"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.sum("credits").alias("credits"),
        F.collect_set(month_start("ts")).alias("months"),
        F.min("created_at").alias("signup_dt"),
        F.min(F.when(signal, F.col("ts"))).alias("first_signal_ts"),
        F.collect_set(event_zone("event", cfg.zones)).alias("zones"),
    )


def value_counts(ev: DataFrame) -> DataFrame:
    """(person_id, attribute, value, n) for the non-null usual-attribute values."""
    long = ev.select(
        "person_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in MODAL_COLUMNS])).alias("kv"),
    ).select("person_id", "kv.attribute", "kv.value")
    return long.where(F.col("value").isNotNull()).groupBy("person_id", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))


def merge_state(old: DataFrame, inc: DataFrame) -> DataFrame:
    """Combine stored state with a batch increment, person by person (full outer)."""
    o = old.select("person_id", *[F.col(c).alias(f"o_{c}") for c in STATE_COLUMNS])
    i = inc.select("person_id", *[F.col(c).alias(f"i_{c}") for c in STATE_COLUMNS])
    j = o.join(i, "person_id", "full_outer")

    def both(c, fn):
        return F.when(F.col(f"o_{c}").isNull(), F.col(f"i_{c}")).when(F.col(f"i_{c}").isNull(), F.col(f"o_{c}")).otherwise(fn(F.col(f"o_{c}"), F.col(f"i_{c}")))

    return j.select(
        "person_id",
        both("total_events", lambda a, b: a + b).alias("total_events"),
        both("events", F.array_union).alias("events"),
        F.least("o_first_seen", "i_first_seen").alias("first_seen"),
        F.greatest("o_last_seen", "i_last_seen").alias("last_seen"),
        both("credits", lambda a, b: a + b).alias("credits"),
        both("months", F.array_union).alias("months"),
        F.least("o_signup_dt", "i_signup_dt").alias("signup_dt"),
        F.least("o_first_signal_ts", "i_first_signal_ts").alias("first_signal_ts"),
        both("zones", F.array_union).alias("zones"),
    )


def _latest(stored: DataFrame, keys, persons: DataFrame | None = None) -> DataFrame:
    if persons is not None:
        stored = stored.join(persons, "person_id", "left_semi")
    rest = [c for c in stored.columns if c not in (*keys, "seq")]
    best = stored.groupBy(*keys).agg(F.max_by(F.struct(*rest), "seq").alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])


def update_users(
    spark: SparkSession, state_dir: str, fresh: DataFrame, recompute: DataFrame, seq: int, cfg: AnalysisConfig = DEFAULT
) -> None:
    """Merge the batch's new events into the per-user state and write the changed rows.

    Only persons with new events are touched, and only their stored state is read; the
    persons in ``recompute`` are rebuilt from the merged event table instead.
    """
    state_path, counts_path = f"{state_dir}/user_state", f"{state_dir}/user_values"
    touched = fresh.select("person_id").distinct()
    inc = user_state(fresh, cfg)
    inc_counts = value_counts(fresh)
    # State written by an interrupted attempt of this same sequence number is ignored.
    stored = read_if_exists(spark, state_path)
    stored = stored.where(F.col("seq") < seq) if stored is not None else None
    stored_counts = read_if_exists(spark, counts_path)
    stored_counts = stored_counts.where(F.col("seq") < seq) if stored_counts is not None else None
    if stored is not None:
        merged = merge_state(_latest(stored, ["person_id"], touched), inc)
    else:
        merged = inc
    if stored_counts is not None:
        old = _latest(stored_counts, ["person_id", "attribute", "value"], touched)
        counts = old.join(inc_counts.withColumnRenamed("n", "_inc"), ["person_id", "attribute", "value"], "full_outer").select(
            "person_id", "attribute", "value", (F.coalesce("n", F.lit(0)) + F.coalesce("_inc", F.lit(0))).alias("n")
        )
    else:
        counts = inc_counts
    redo = recompute.distinct()
    if redo.limit(1).count() > 0:
        ev = events_table(spark, state_dir).join(redo, "person_id", "left_semi")
        merged = merged.join(redo, "person_id", "left_anti").unionByName(user_state(ev, cfg))
        counts = counts.join(redo, "person_id", "left_anti").unionByName(value_counts(ev))
        # A rebuilt person's attribute values that no longer occur are written as zero.
        if stored_counts is not None:
            gone = _latest(stored_counts, ["person_id", "attribute", "value"], redo).join(
                value_counts(ev), ["person_id", "attribute", "value"], "left_anti"
            )
            counts = counts.unionByName(gone.withColumn("n", F.lit(0).cast("long")))
    merged.withColumn("seq", F.lit(seq)).write.mode("overwrite").parquet(f"{state_path}/seq={seq}")
    counts.withColumn("seq", F.lit(seq)).write.mode("overwrite").parquet(f"{counts_path}/seq={seq}")


def users_table(spark: SparkSession, state_dir: str, cfg: AnalysisConfig = DEFAULT) -> DataFrame | None:
    """Current user table from the merged state; recency is measured from the latest event."""
    stored = read_if_exists(spark, f"{state_dir}/user_state")
    if stored is None:
        return None
    state = _latest(stored, ["person_id"])
    counts = _latest(spark.read.parquet(f"{state_dir}/user_values"), ["person_id", "attribute", "value"])
    usual = (
        counts.where(F.col("n") > 0)
        .groupBy("person_id")
        .pivot("attribute", list(MODAL_COLUMNS))
        .agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))))
    )
    users = state.join(usual, "person_id", "left")
    act = micros_between("first_signal_ts", "signup_dt")
    users = users.select(
        "person_id",
        "total_events",
        F.size("events").cast("long").alias("distinct_events"),
        "first_seen",
        "last_seen",
        F.coalesce(F.col("credits"), F.lit(0.0)).alias("total_credits"),
        F.size("months").cast("long").alias("active_months"),
        "signup_dt",
        F.col("first_seen").alias("first_event_ts"),
        F.size("zones").cast("long").alias("depth_score"),
        *MODAL_COLUMNS,
        F.when(act <= cfg.window_micros, 1).otherwise(0).cast("int").alias("activated"),
        depth_segment(F.size("zones")).alias("depth_segment"),
        floor_days(micros_between("last_seen", "first_seen")).alias("days_active_span"),
        F.date_format("signup_dt", "yyyy-MM").alias("signup_cohort"),
    )
    as_of = users.select(F.max("last_seen")).scalar()
    days = floor_days(micros_between(as_of, F.col("last_seen")))
    users = users.withColumn("days_since_last", days).withColumn("lifecycle_stage", lifecycle_stage("days_since_last"))
    return users.select(*USER_METRICS_COLUMNS)

