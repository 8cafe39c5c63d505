"""Cohort and month-over-month retention over calendar months (UTC).

The working table is one row per (person, active month): tiny compared with the events,
and never more rows per person than months in the data, so windows keyed by person
are cheap even for a person with a huge share of all events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.operators.events import signup_anchor
from usagelens.functions.columns import month_start


def _months_between(later, earlier):
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def user_month_activity(ev: DataFrame) -> DataFrame:
    """(person, month) rows with the sign-up cohort month and calendar offset.

    Events are first reduced to (person, month) with the earliest ``created_at`` of each,
    then the person's sign-up (earliest over all their events, including those with an
    unparseable time) is a window over those few rows.
    """
    pm = ev.groupBy("person_id", month_start("ts").alias("month")).agg(F.min("created_at").alias("_c"))
    pm = pm.withColumn("_signup", F.min("_c").over(Window.partitionBy("person_id")))
    pm = pm.select("person_id", "month", month_start("_signup").alias("cohort")).where(
        F.col("month").isNotNull() & F.col("cohort").isNotNull()
    )
    return pm.select("person_id", "month", "cohort", _months_between(F.col("month"), F.col("cohort")).alias("months_since_signup"))


def cohort_sizes(activity: DataFrame) -> DataFrame:
    return (
        activity.where(F.col("months_since_signup") == 0)
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )


def _offsets_seen(activity: DataFrame, max_offset: int):
    return (
        activity.where(F.col("months_since_signup") <= max_offset)
        .select(F.sort_array(F.collect_set("months_since_signup")))
        .scalar()
    )


def cohort_retention(
    activity: DataFrame,
    max_offset: int = 4,
    keys: Sequence[str] = (),
    offsets=None,
    last_month=None,
) -> DataFrame:
    """Retention per cohort and month offset on a zero-filled grid.

    The grid is every cohort (within each key group) times every offset seen anywhere
    in ``activity`` up to ``max_offset``. ``cohort_size`` counts users active at offset 0;
    ``observable`` is false for cells after the last month present in the data.
    """
    k = list(keys)
    offs = offsets if offsets is not None else _offsets_seen(activity, max_offset)
    last = last_month if last_month is not None else activity.select(F.max("month")).scalar()
    cells = activity.groupBy(*k, "cohort", F.col("months_since_signup").alias("offset")).agg(
        F.count(F.lit(1)).alias("_active")
    )
    sizes = cells.where(F.col("offset") == 0).select(*k, "cohort", F.col("_active").alias("_size"))
    cohorts = activity.select(*k, "cohort").distinct()
    grid = cohorts.select(*k, "cohort", F.explode(offs).alias("offset"))
    out = grid.join(cells, [*k, "cohort", "offset"], "left").join(sizes, [*k, "cohort"], "left")
    size = F.coalesce(F.col("_size"), F.lit(0)).cast("long")
    active = F.coalesce(F.col("_active"), F.lit(0)).cast("long")
    return out.select(
        *k,
        "cohort",
        F.col("offset").cast("int").alias("offset"),
        size.alias("cohort_size"),
        active.alias("active_users"),
        F.when(size > 0, 100.0 * active / size).alias("retention_pct"),
        (F.add_months(F.col("cohort"), F.col("offset")) <= last).alias("observable"),
    )


def retention_matrix(retention: DataFrame, max_offset: int = 4) -> DataFrame:
    """One row per cohort, a column per offset: ``m<k>`` and ``mneg<k>`` for negative ones."""
    negatives = retention.where(F.col("offset") < 0).select(F.sort_array(F.collect_set("offset"))).first()[0]
    offsets = sorted(negatives or []) + list(range(0, max_offset + 1))
    names = {o: (f"mneg{-o}" if o < 0 else f"m{o}") for o in offsets}
    # One conditional aggregate per known offset: a single pass per cohort, no pivot
    # discovery and no join back to the cohort sizes.
    wide = retention.groupBy("cohort").agg(
        F.max("cohort_size").alias("_size"),
        *[F.max(F.when(F.col("offset") == o, F.col("retention_pct"))).alias(f"_o{i}") for i, o in enumerate(offsets)],
    )
    cols = [
        F.when(F.col("_size") > 0, F.coalesce(F.col(f"_o{i}"), F.lit(0.0))).cast("double").alias(names[o])
        for i, o in enumerate(offsets)
    ]
    return wide.select("cohort", *[c for c, o in zip(cols, offsets) if o >= 0], *[c for c, o in zip(cols, offsets) if o < 0])


def mom_retention(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Share of each month's users also active in the next month present in the data.

    With ``keys`` (for example a segment), users are counted within each key group. The next
    month is that of the whole data, so a group that nobody returns to shows 0.
    """
    k = list(keys)
    months = activity.select("month").distinct()
    nxt = months.select("month", F.lead("month").over(Window.orderBy("month")).alias("next_month"))
    per_user = activity.select(
        *k,
        "person_id",
        "month",
        F.lead("month").over(Window.partitionBy(*k, "person_id").orderBy("month")).alias("_user_next"),
    )
    joined = per_user.join(nxt, "month")
    out = (
        joined.where(F.col("next_month").isNotNull())
        .groupBy(*k, "month", "next_month")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("_user_next") == F.col("next_month")).alias("retained_next"),
        )
    )
    return out.select(
        *k,
        "month",
        "next_month",
        "active_users",
        "retained_next",
        F.try_divide(100.0 * F.col("retained_next"), F.col("active_users")).alias("retention_rate"),
    )


def _segments(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("lib").isNotNull() & F.col("os").isNotNull()).select("person_id", "lib", "os")


def month_over_month_by_segment(activity: DataFrame, segments: DataFrame) -> DataFrame:
    """Month-over-month retention within each (lib, os) segment of the usual platform and OS."""
    tagged = activity.join(_segments(segments), "person_id", "left")
    return mom_retention(tagged, ["lib", "os"]).where("lib is not null")


def retention_by_segment(activity: DataFrame, segments: DataFrame, max_offset: int = 4) -> DataFrame:
    """Cohort and month-over-month retention within each (lib, os) segment.

    Offsets and the next month are those of the whole data: a segment that loses everyone
    shows 0 for its last active month. Without a later month, ``retained_next`` is null.
    """
    offs = _offsets_seen(activity, max_offset)
    keys = ["lib", "os"]
    tagged = activity.join(_segments(segments), "person_id")
    grid = cohort_retention(tagged, max_offset, keys=keys, offsets=offs, last_month=F.lit(None)).drop("observable")

    months = activity.select(F.sort_array(F.collect_set("month"))).scalar()
    following = F.get(F.filter("_months", lambda m: m > F.col("_month")), F.lit(0))
    own_next = F.lead("month").over(Window.partitionBy("person_id").orderBy("month"))
    stays = (
        tagged.withColumn("_own_next", own_next)
        .select("*", months.alias("_months"), F.col("month").alias("_month"))
        .where(F.col("_own_next") == following)
        .groupBy(*keys, "cohort", F.col("months_since_signup").alias("offset"))
        .agg(F.count("*").alias("_stay"))
    )
    month = F.add_months("cohort", F.col("offset"))
    out = grid.join(stays, [*keys, "cohort", "offset"], "left").select("*", months.alias("_months"), month.alias("_month"))
    retained = F.when(following.isNotNull(), F.coalesce("_stay", F.lit(0)))
    return out.select(*grid.columns, retained.alias("retained_next")).withColumn(
        "next_month_pct", F.try_divide(100.0 * F.col("retained_next"), F.col("active_users"))
    )


def first_event_cohorts(ev: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """(person, month) activity where the cohort is the month of the first real event."""
    real = ev.where(F.col("ts").isNotNull() & ~F.col("event").isin(*exclude))
    pm = real.groupBy("person_id", month_start("ts").alias("month")).agg(F.lit(1).alias("_x"))
    pm = pm.withColumn("cohort", F.min("month").over(Window.partitionBy("person_id")))
    return pm.select("person_id", "month", "cohort", _months_between(F.col("month"), F.col("cohort")).alias("months_since_signup"))


def first_event_retention(ev: DataFrame, exclude: Sequence[str], max_offset: int = 4) -> DataFrame:
    return cohort_retention(first_event_cohorts(ev, exclude), max_offset).drop("observable")


def monthly_user_activity(ev: DataFrame) -> DataFrame:
    """Per person and month: events, event types, sessions, credits, first lib and os.

    Sessions are counted in two levels, distinct (person, month, session) first, so a
    very active person never holds a set of session ids in one aggregation buffer.
    """
    dated = ev.where(F.col("ts").isNotNull()).withColumn("month", month_start("ts"))
    order = F.struct("ts", "uuid")
    base = dated.groupBy("person_id", "month").agg(
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set("event")).cast("long").alias("event_types"),
        F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credits"),
        F.min_by("lib", F.when(F.col("lib").isNotNull(), order)).alias("first_lib"),
        F.min_by("os", F.when(F.col("os").isNotNull(), order)).alias("first_os"),
    )
    sessions = (
        dated.where(F.col("session_id").isNotNull())
        .groupBy("person_id", "month", "session_id")
        .agg(F.lit(1).alias("_x"))
        .groupBy("person_id", "month")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    out = base.join(sessions, ["person_id", "month"], "left")
    return out.select(
        "person_id",
        "month",
        "events",
        "event_types",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        "credits",
        "first_lib",
        "first_os",
    )


def credits_by_cohort_month(ev: DataFrame) -> DataFrame:
    """Credit spend per sign-up cohort and calendar months since sign-up.

    Events are summed per person and month first, so the sign-up time joins small rows.
    """
    monthly = ev.where("ts is not null").groupBy("person_id", month_start("ts").alias("month")).agg(F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credits"))
    cohorts = signup_anchor(ev).where("signup_dt is not null").select("person_id", month_start("signup_dt").alias("cohort"))
    spend = monthly.join(cohorts, "person_id").groupBy("cohort", _months_between(F.col("month"), F.col("cohort")).cast("int").alias("offset")).agg(
        F.count("*").alias("active_users"), F.count_if(F.col("credits") > 0).alias("spenders"), F.sum("credits").alias("total_credits")
    )
    return spend.select(
        "*",
        (F.col("total_credits") / F.col("active_users")).alias("credits_per_active_user"),
        (100.0 * F.col("spenders") / F.col("active_users")).alias("spender_pct"),
    )


def hourly_activity_profile(ev: DataFrame) -> DataFrame:
    """Events, distinct users and the busiest single hour for each UTC weekday (1: Monday) and hour."""
    slot = [(F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour")]
    hours = ev.where("ts is not null").select("person_id", F.date_trunc("hour", "ts").alias("at"))
    events = hours.groupBy("at").count().groupBy(*slot).agg(F.sum("count").alias("events"), F.max("count").alias("peak_events"))
    users = hours.select("person_id", *slot).distinct().groupBy("weekday", "hour").agg(F.count("*").alias("active_users"))
    week = ev.sparkSession.range(168).select(F.expr("cast(id div 24 + 1 as int) as weekday"), F.expr("cast(id % 24 as int) as hour"))
    found = week.join(events, ["weekday", "hour"], "left").join(users, ["weekday", "hour"], "left").na.fill(0)
    return found.select("weekday", "hour", "events", "active_users", "peak_events")
