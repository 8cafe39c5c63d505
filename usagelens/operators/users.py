"""Per-user metrics: activation, stickiness, depth, usual attributes, lifecycle and cohort.

Everything per user comes from ONE aggregation of the canonical events keyed by
``person_id``. Every aggregate in it (count, min, max, sum, small sets, ``mode``,
``min_by``) merges map-side, so a person who owns a large share of all events costs one
partial row per map task instead of one huge task. Activation and stickiness need no
join back to the events: "some signal event within 7 days of sign-up, no lower bound"
is exactly "the earliest signal event is within 7 days", and "some event after day 7" is
"the latest event is after day 7".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, OTHER_ZONE, AnalysisConfig
from usagelens.functions.columns import (
    depth_segment,
    event_zone,
    floor_days,
    fractional_days,
    lifecycle_stage,
    micros_between,
    month_start,
)

MODAL_COLUMNS: tuple[str, ...] = ("lib", "os", "country", "device")

USER_METRICS_COLUMNS: tuple[str, ...] = (
    "person_id",
    "total_events",
    "distinct_events",
    "first_seen",
    "last_seen",
    "total_credits",
    "active_months",
    "signup_dt",
    "first_event_ts",
    "depth_score",
    "lib",
    "os",
    "country",
    "device",
    "activated",
    "depth_segment",
    "days_active_span",
    "days_since_last",
    "lifecycle_stage",
    "signup_cohort",
)


def user_aggregates(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """The fused per-user aggregate every user-level operator selects from.

    Unused aggregates are pruned by the optimizer, so selecting a few columns computes
    only those.
    """
    signal = F.col("event").isin(*cfg.signal_events)
    zone = event_zone("event", cfg.zones)
    first_key = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("uuid"))
    agg = ev.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.size(F.collect_set("event")).alias("distinct_events"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.coalesce(F.sum("credits"), F.lit(0.0)).alias("total_credits"),
        F.size(F.collect_set(month_start("ts"))).alias("active_months"),
        F.min("created_at").alias("signup_dt"),
        F.min(F.when(signal, F.col("ts"))).alias("first_signal_ts"),
        F.collect_set(zone).alias("zones"),
        *[F.mode(c, True).alias(c) for c in MODAL_COLUMNS],
        F.min_by(F.col("country"), first_key).alias("first_country"),
    )
    w = F.lit(cfg.window_micros)
    act = micros_between("first_signal_ts", "signup_dt")
    post = micros_between("last_seen", "signup_dt")
    return agg.select(
        "*",
        F.size("zones").cast("long").alias("depth_score"),
        F.size(F.array_remove("zones", OTHER_ZONE)).cast("long").alias("depth_no_other"),
        F.when(act <= w, 1).otherwise(0).alias("activated"),
        F.when(post > w, 1).otherwise(0).alias("sticky"),
    )


def activation_flags(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    return user_aggregates(ev, cfg).select("person_id", "activated")


def stickiness_flags(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    return user_aggregates(ev, cfg).select("person_id", "sticky")


def depth_scores(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    return user_aggregates(ev, cfg).select(
        "person_id",
        "depth_score",
        "depth_no_other",
        depth_segment("depth_score").alias("depth_segment"),
    )


def modal_attributes(ev: DataFrame) -> DataFrame:
    """Most frequent non-null lib, os, country and device; ties to the smallest text."""
    return ev.groupBy("person_id").agg(*[F.mode(c, True).alias(c) for c in MODAL_COLUMNS])


def user_activity_stats(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    u = user_aggregates(ev, cfg)
    return u.select(
        "person_id",
        "total_events",
        F.col("distinct_events").cast("long").alias("distinct_events"),
        "first_seen",
        "last_seen",
        "total_credits",
        F.col("active_months").cast("long").alias("active_months"),
        floor_days(micros_between("last_seen", "first_seen")).alias("days_active_span"),
    )


def signup_cohorts(anchor: DataFrame) -> DataFrame:
    return anchor.select("person_id", F.date_format("signup_dt", "yyyy-MM").alias("signup_cohort"))


def _with_recency(users: DataFrame) -> DataFrame:
    """Add ``days_since_last`` and ``lifecycle_stage`` measured from the latest event.

    ``as_of`` is one scalar (the latest ``last_seen``) attached as a scalar subquery,
    so no join or cross product is needed.
    """
    as_of = users.select(F.max("last_seen")).scalar()
    days = floor_days(micros_between(as_of, F.col("last_seen")))
    return users.withColumn("days_since_last", days).withColumn(
        "lifecycle_stage", lifecycle_stage("days_since_last")
    )


def lifecycle_stages(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    u = user_aggregates(ev, cfg).select("person_id", "last_seen")
    return _with_recency(u).select("person_id", "last_seen", "days_since_last", "lifecycle_stage")


def user_metrics(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """The 20-column user table, one row per person of the canonical events."""
    u = user_aggregates(ev, cfg)
    u = u.select(
        "person_id",
        "total_events",
        F.col("distinct_events").cast("long").alias("distinct_events"),
        "first_seen",
        "last_seen",
        "total_credits",
        F.col("active_months").cast("long").alias("active_months"),
        "signup_dt",
        F.col("first_seen").alias("first_event_ts"),
        "depth_score",
        *MODAL_COLUMNS,
        F.col("activated").cast("int").alias("activated"),
        depth_segment("depth_score").alias("depth_segment"),
        floor_days(micros_between("last_seen", "first_seen")).alias("days_active_span"),
        F.date_format("signup_dt", "yyyy-MM").alias("signup_cohort"),
    )
    return _with_recency(u).select(*USER_METRICS_COLUMNS)


def user_kpis(users: DataFrame) -> DataFrame:
    """Users, activated users, activation rate and median depth (depth has < 10 values)."""
    return users.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("activated"), F.lit(0)).cast("long").alias("activated_users"),
        F.median("depth_score").cast("double").alias("median_depth"),
    ).select(
        "users",
        "activated_users",
        F.try_divide(100.0 * F.col("activated_users"), F.col("users")).alias("activation_rate"),
        "median_depth",
    )


def user_distribution(users: DataFrame) -> DataFrame:
    dims = ["depth_segment", "lifecycle_stage", "signup_cohort"]
    long = users.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
        ).alias("d")
    ).select("d.dimension", "d.value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def lifecycle_by_tenure(users: DataFrame, new_days: int = 7) -> DataFrame:
    """New when signed up at most ``new_days`` ago; otherwise Active, At-Risk or Churned."""
    as_of = users.select(F.max("last_seen")).scalar()
    tenure = floor_days(micros_between(as_of, F.col("signup_dt")))
    days = floor_days(micros_between(as_of, F.col("last_seen")))
    out = users.select("person_id", "signup_dt", "last_seen", tenure.alias("tenure_days"), days.alias("days_since_last"))
    stage = (
        F.when(F.col("signup_dt").isNull() | F.col("last_seen").isNull(), F.lit(None))
        .when(F.col("tenure_days") <= new_days, F.lit("New"))
        .when(F.col("days_since_last").between(0, 30), F.lit("Active"))
        .when(F.col("days_since_last").between(31, 60), F.lit("At-Risk"))
        .when(F.col("days_since_last") >= 61, F.lit("Churned"))
    )
    return out.select(
        "person_id",
        F.when(F.col("signup_dt").isNotNull() & F.col("last_seen").isNotNull(), F.col("tenure_days")).alias("tenure_days"),
        "days_since_last",
        stage.alias("stage"),
    )


def prefix_depth_score(ev: DataFrame) -> DataFrame:
    """Distinct event-name prefixes (text before the first underscore) per person.

    Two-level aggregation: (person, prefix) pairs first, then a count per person, so no
    set of prefixes is ever held per person.
    """
    prefix = F.substring_index(F.col("event"), "_", 1)
    pairs = ev.groupBy("person_id", prefix.alias("prefix")).agg(F.lit(1).alias("_x"))
    return pairs.groupBy("person_id").agg(F.count(F.lit(1)).alias("prefix_depth"))


def sticky_user_metrics(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Returning-user analysis table; depth here leaves out the catch-all zone."""
    u = user_aggregates(ev, cfg)
    return u.select(
        "person_id",
        "total_events",
        "first_seen",
        "last_seen",
        F.col("active_months").cast("long").alias("active_months"),
        F.col("depth_no_other").alias("depth"),
        F.col("sticky").cast("int").alias("sticky"),
        fractional_days(micros_between("last_seen", "first_seen")).alias("span_days"),
    )
