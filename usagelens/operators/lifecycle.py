"""How users stay, leave and change over time: survival, weekly transitions, cohort changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, AnalysisConfig
from usagelens.functions import floor_days, lifecycle_stage, micros_between
from usagelens.operators.users import user_aggregates

DAY_MICROS = 86_400_000_000
CHURN_DAYS = 60  # without an event, after which a user has left
UNSEEN = "Unseen"


def user_survival(ev: DataFrame, churn_days: int = CHURN_DAYS, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Share of each platform's users who still come back, by days since sign-up.

    Users last seen less than ``churn_days`` before the latest event have not left yet; each
    counts as long as it was observed (the Kaplan-Meier estimate). Returns a row for each lib
    and day on which someone left: at_risk, left_users and staying_pct. Users without a
    platform, a sign-up or an event time are left out.
    """
    users = user_aggregates(ev, cfg).select("lib", "signup_dt", "last_seen")
    horizon = F.timestamp_micros(F.unix_micros(users.select(F.max("last_seen")).scalar()) - churn_days * DAY_MICROS)
    days = floor_days(micros_between(F.least("last_seen", "horizon"), "signup_dt"))
    by_day = (
        users.withColumn("horizon", horizon)
        .where("lib is not null and last_seen is not null and signup_dt <= horizon")
        .groupBy("lib", F.greatest(days, F.lit(0)).cast("int").alias("day"))
        .agg(F.count("*").alias("users"), F.count_if(F.expr("last_seen < horizon")).alias("left_users"))
    )
    from_here_on = Window.partitionBy("lib").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    until_here = Window.partitionBy("lib").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        by_day.withColumn("at_risk", F.sum("users").over(from_here_on))
        .withColumn("staying_pct", 100 * F.product(1 - F.col("left_users") / F.col("at_risk")).over(until_here))
        .where("left_users > 0")
        .select("lib", "day", "at_risk", "left_users", "staying_pct")
    )


def lifecycle_transitions(ev: DataFrame, step_days: int = 7) -> DataFrame:
    """Persons by lifecycle stage at each weekly snapshot and at the one before.

    Snapshots go back from the latest event in steps of ``step_days``. Events are first reduced
    to each person's last one before each snapshot; that one holds until the next snapshot
    with a later event. Persons are in no snapshot before their first event; their first
    stage follows ``Unseen``.
    """
    step = step_days * DAY_MICROS
    latest = F.unix_micros(ev.select(F.max("ts")).scalar())
    seen = (
        ev.where("ts is not null")
        .select("person_id", "ts", F.floor((latest - F.unix_micros("ts")) / step).alias("snapshot"))
        .groupBy("person_id", "snapshot")
        .agg(F.max("ts").alias("last_seen"))
    )
    later = F.lag("snapshot", 1, -1).over(Window.partitionBy("person_id").orderBy("snapshot"))
    held = seen.withColumn("later", later).select("person_id", "last_seen", F.explode(F.sequence(F.col("later") + 1, "snapshot")).alias("snapshot"))
    held = held.withColumn("as_of", F.timestamp_micros(latest - F.col("snapshot") * step))
    stages = held.withColumn("to_stage", lifecycle_stage(floor_days(micros_between("as_of", "last_seen"))))
    earlier = Window.partitionBy("person_id").orderBy(F.desc("snapshot"))
    return (
        stages.withColumn("from_stage", F.lag("to_stage", 1, UNSEEN).over(earlier))
        .groupBy("as_of", "from_stage", "to_stage")
        .agg(F.count("*").alias("users"))
    )


def activation_change_breakdown(users: DataFrame, persons: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Why activation changed from one sign-up cohort to the next: other channels, or other behaviour.

    Takes the user table and the persons with their referring domain, the channel. A channel's
    ``mix_effect`` is the change in its share of users, valued by how far its rate is from the
    overall one; its ``rate_effect`` is the change in its own rate. Both over all channels add up
    to the change in percent. Users who signed up within the last window are left out, as they
    may still activate. The first cohort has no rows.
    """
    latest = users.select(F.max("last_seen")).scalar()
    channel = persons.select("person_id", F.col("initial_referring_domain").alias("channel"))
    cells = (
        users.withColumn("latest", latest)
        .where(micros_between("latest", "signup_dt") >= cfg.window_micros)
        .join(channel, "person_id", "left")
        .groupBy("signup_cohort", F.coalesce("channel", F.lit("none")).alias("channel"))
        .agg(F.count("*").alias("users"), F.sum("activated").alias("activated"))
    )
    cohorts = cells.groupBy("signup_cohort").agg(F.sum("users").alias("all_users"), F.sum("activated").alias("all_activated"))
    # One row per month: its own figures, and the cohort that it is compared with.
    cohorts = cohorts.withColumn("next_cohort", F.lead("signup_cohort").over(Window.orderBy("signup_cohort")))
    facts = cells.join(F.broadcast(cohorts), "signup_cohort").select(
        "signup_cohort", "next_cohort", "channel", "users",
        (F.col("users") / F.col("all_users")).alias("share"),
        (100 * F.col("activated") / F.col("users")).alias("rate"),
    )
    own = F.struct("users", "share", "rate").alias("own")
    sides = facts.select("signup_cohort", "channel", F.lit(True).alias("is_now"), own).union(
        facts.where("next_cohort is not null").select("next_cohort", "channel", F.lit(False), own)
    )
    side = lambda now: F.max(F.when(F.col("is_now") == now, F.col("own")))
    pairs = sides.groupBy("signup_cohort", "channel").agg(side(True).alias("now"), side(False).alias("before"))
    overall = cohorts.select(
        F.col("next_cohort").alias("signup_cohort"), (100 * F.col("all_activated") / F.col("all_users")).alias("overall_before")
    ).join(cohorts.select("signup_cohort", (100 * F.col("all_activated") / F.col("all_users")).alias("overall_now")), "signup_cohort")
    filled = pairs.join(F.broadcast(overall), "signup_cohort").select(
        "*",
        *(F.coalesce(f"{x}.share", F.lit(0.0)).alias(f"share_{x}") for x in ("now", "before")),
        *(F.coalesce(f"{x}.rate", f"{y}.rate").alias(f"rate_{x}") for x, y in (("now", "before"), ("before", "now"))),
    )
    mix = F.expr("(share_now - share_before) * ((rate_now + rate_before) / 2 - (overall_now + overall_before) / 2)")
    rate = F.expr("(rate_now - rate_before) * (share_now + share_before) / 2")
    return filled.select(
        "signup_cohort", "channel",
        F.coalesce("now.users", F.lit(0)).alias("users"), F.coalesce("before.users", F.lit(0)).alias("prev_users"),
        F.round(mix, 9).alias("mix_effect"), F.round(rate, 9).alias("rate_effect"),
    )
