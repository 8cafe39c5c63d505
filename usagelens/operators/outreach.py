"""When to write to users, and what happens to those who run out of credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, AnalysisConfig
from usagelens.operators.events import signup_anchor

LIMIT_EVENT = "credits_exceeded"
TOP_UP_EVENT = "addon_credits_used"


def days_after(time: str, days: int) -> Column:
    return F.col(time) + F.expr(f"interval {24 * days} hours")


def with_person_times(ev: DataFrame, times: DataFrame) -> DataFrame:
    """Events beside their person's row of ``times``; a second key lets Spark split a hot person."""
    code = F.crc32("person_id").alias("_code")
    return ev.select("*", code).join(times.select("*", code), ["person_id", "_code"]).drop("_code")


def reengagement_steps(ev: DataFrame, persons: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """The messages each new user was due after 1, 3 and 7 days, and whether they came back.

    ``nudge``: nothing done until then. ``guided_demo``: no core action until then. ``use_case``:
    nothing done since the first day. Users who never did anything are due all three.
    """
    known = persons.select("person_id", "created_at")
    signup = signup_anchor(ev).join(known, "person_id", "full_outer").select("person_id", F.coalesce("signup_dt", "created_at").alias("signup"))
    signup = signup.where("signup is not null")
    timed = ev.where("ts is not null").select("person_id", "ts", "event")
    after_first_day = F.col("ts") > days_after("signup", 1)
    facts = with_person_times(timed, signup).groupBy("person_id").agg(
        F.min("ts").alias("first"),
        F.min(F.when(F.col("event").isin(*cfg.signal_events), F.col("ts"))).alias("first_signal"),
        F.min(F.when(after_first_day, F.col("ts"))).alias("first_later"),
        F.max("ts").alias("last"),
    )
    rules = [("nudge", 1, "first"), ("guided_demo", 3, "first_signal"), ("use_case", 7, "first_later")]
    steps = F.array(*[F.struct(F.lit(n).alias("step"), days_after("signup", d).alias("due_at"), F.col(c).alias("done")) for n, d, c in rules])
    due = signup.join(facts, "person_id", "left").select("person_id", "last", F.inline(steps))
    due = due.where((F.col("due_at") <= timed.select(F.max("ts")).scalar()) & (F.col("done").isNull() | (F.col("done") > F.col("due_at"))))
    return due.select("person_id", "step", "due_at", F.coalesce(F.col("last") > F.col("due_at"), F.lit(False)).alias("came_back"))


def credit_limit_outcomes(ev: DataFrame, persons: DataFrame, days: int = 7) -> DataFrame:
    """Per plan, how many users leave after first hitting the credit limit, with and without add-on credits.

    Users who hit it in the last ``days`` of the data can't be judged yet and are left out.
    """
    timed = ev.where("ts is not null").select("person_id", "ts", "event")
    hit = timed.groupBy("person_id").agg(F.min(F.when(F.col("event") == LIMIT_EVENT, F.col("ts"))).alias("limit"), F.max("ts").alias("last"))
    hit = hit.where(days_after("limit", days) < timed.select(F.max("ts")).scalar())
    in_time = (F.col("ts") > F.col("limit")) & (F.col("ts") <= days_after("limit", days))
    topped_up = with_person_times(timed.where(F.col("event") == TOP_UP_EVENT), hit).where(in_time).select("person_id").distinct()
    judged = (
        hit.join(topped_up.withColumn("topped_up", F.lit(True)), "person_id", "left")
        .join(persons.select("person_id", "plan"), "person_id", "left")
        .select(F.coalesce("plan", F.lit("unknown")).alias("plan"), F.coalesce("topped_up", F.lit(False)).alias("topped_up"),
                (F.col("last") <= days_after("limit", days)).alias("gone"))
    )
    found = judged.groupBy("plan", "topped_up").agg(F.count("*").alias("users"), F.count_if("gone").alias("left_users"))
    return found.withColumn("left_pct", 100.0 * F.col("left_users") / F.col("users"))
