"""Behaviour of returning ("sticky") users: timing, zones, sessions, heavy users, paths.

Sticky means any event more than 7 days after sign-up. Per-user facts come from the
fused user aggregation (``users.user_aggregates``); per-event facts that depend on the
sign-up anchor use ``events.with_signup``. Orderings that would otherwise need one
window over all of a person's rows are split: top-k per person uses a window whose
row limit Spark applies map-side before the shuffle, and session gaps are computed
within (person, day) and stitched across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, OTHER_ZONE, AnalysisConfig
from usagelens.functions.columns import fractional_days, micros_between
from usagelens.operators.events import with_signup
from usagelens.operators.ranking import exact_quantiles, quantile_column
from usagelens.operators.users import sticky_user_metrics, user_aggregates


def _pct(part, whole):
    return F.try_divide(100.0 * part, whole)


def sticky_cohort_summary(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    users = user_aggregates(ev, cfg).agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("sticky"), F.lit(0)).cast("long").alias("sticky_users")
    )
    post = with_signup(ev).where(F.col("offset_us") > cfg.window_micros).select(F.count(F.lit(1))).scalar()
    return users.select(
        "users",
        "sticky_users",
        _pct(F.col("sticky_users"), F.col("users")).alias("sticky_pct"),
        post.alias("post_window_events"),
    )


def post_window_top_events(ev: DataFrame, k: int = 25, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    post = with_signup(ev).where(F.col("offset_us") > cfg.window_micros)
    total = post.select(F.count(F.lit(1))).scalar()
    counts = post.groupBy("event").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("event").asc()).limit(k)
    return top.select("event", "n", _pct(F.col("n"), total).alias("pct"))


def stickiness_by_country(ev: DataFrame, k: int = 20, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Return rate per first-event country, for the k largest countries, against their median."""
    u = user_aggregates(ev, cfg).where(F.col("first_country").isNotNull())
    per = u.groupBy(F.col("first_country").alias("country")).agg(
        F.count(F.lit(1)).alias("total_users"), F.sum("sticky").cast("long").alias("sticky_users")
    )
    top = per.orderBy(F.col("total_users").desc(), F.col("country").asc()).limit(k)
    rated = top.select("country", "total_users", "sticky_users", _pct(F.col("sticky_users"), F.col("total_users")).alias("rate"))
    med = rated.select(F.median("rate")).scalar()
    return rated.select("*", (F.col("rate") >= med).alias("at_or_above_median"))


def time_to_activation(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Days from sign-up to the first signal event, clipped to [0, 7], for sticky users."""
    u = user_aggregates(ev, cfg)
    off = micros_between("first_signal_ts", "signup_dt")
    days = F.least(F.greatest(fractional_days(off), F.lit(0.0)), F.lit(float(cfg.window_days)))
    out = u.where((F.col("sticky") == 1) & off.isNotNull()).select("person_id", days.alias("days_to_act"))
    speed = (
        F.when(F.col("days_to_act") <= 1, F.lit("Fast"))
        .when(F.col("days_to_act") <= 4, F.lit("Mid"))
        .otherwise(F.lit("Slow"))
    )
    return out.select("person_id", "days_to_act", speed.alias("speed"))


def activation_speed(tta: DataFrame) -> DataFrame:
    total = tta.select(F.count(F.lit(1))).scalar()
    counts = tta.groupBy("speed").agg(F.count(F.lit(1)).alias("users"))
    return counts.select("speed", "users", _pct(F.col("users"), total).alias("pct"))


def _bin_table(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias("bin"))


def time_to_activation_histogram(tta: DataFrame, width: float = 0.5, bins: int = 16) -> DataFrame:
    """Fixed half-day bins [0.5 i, 0.5 (i + 1)); the last bin also holds its right edge."""
    idx = F.least(F.floor(F.col("days_to_act") / width).cast("int"), F.lit(bins - 1))
    counts = tta.where(F.col("days_to_act").isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = _bin_table(tta.sparkSession, bins)
    out = grid.join(counts, "bin", "left")
    return out.select(
        (F.col("bin") * width).cast("double").alias("bin_lo"),
        ((F.col("bin") + 1) * width).cast("double").alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("users"),
    )


def depth_by_stickiness(metrics: DataFrame) -> DataFrame:
    """Median and mean depth of sticky users and of the rest (depth has < 10 values)."""
    return metrics.groupBy("sticky").agg(
        F.count(F.lit(1)).alias("users"),
        F.median("depth").cast("double").alias("median_depth"),
        F.avg("depth").alias("mean_depth"),
    )


def zone_adoption(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Share of sticky and non-sticky users who touched each named zone."""
    u = user_aggregates(ev, cfg).select("person_id", "sticky", "zones")
    sizes = u.agg(
        F.count_if(F.col("sticky") == 1).alias("n_sticky"), F.count_if(F.col("sticky") == 0).alias("n_rest")
    )
    touched = u.select("sticky", F.explode(F.array_remove("zones", OTHER_ZONE)).alias("zone"))
    counts = touched.groupBy("zone").agg(
        F.count_if(F.col("sticky") == 1).alias("s"), F.count_if(F.col("sticky") == 0).alias("r")
    )
    n_sticky = sizes.select("n_sticky").scalar()
    n_rest = sizes.select("n_rest").scalar()
    return counts.select(
        "zone",
        F.coalesce(_pct(F.col("s"), n_sticky), F.lit(0.0)).alias("sticky_pct"),
        F.coalesce(_pct(F.col("r"), n_rest), F.lit(0.0)).alias("non_sticky_pct"),
    )


def session_starts(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Earliest time of every session of sticky users, over their whole history.

    Sessions are aggregated first (partial aggregation shrinks a hot person's rows to
    one per session and map task), then restricted to sticky users with a semi join.
    """
    starts = (
        ev.where(F.col("session_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("person_id", "session_id")
        .agg(F.min("ts").alias("start_ts"))
    )
    sticky = user_aggregates(ev, cfg).where(F.col("sticky") == 1).select("person_id")
    return starts.join(sticky, "person_id", "left_semi")


def session_gaps(starts: DataFrame) -> DataFrame:
    """Gap in days from each session start to the previous start of the same person.

    The previous start is looked up within (person, UTC day) first; the first start of a
    day takes the last start of the person's previous active day, found by a window
    over one row per (person, day). No task ever orders all of one person's sessions.
    Zero gaps (sessions starting at the same instant) are dropped.
    """
    s = starts.withColumn("_day", F.to_date("start_ts")).repartition("person_id", "_day")
    within = Window.partitionBy("person_id", "_day").orderBy("start_ts", "session_id")
    s = s.withColumn("_prev_in_day", F.lag("start_ts").over(within))
    days = s.groupBy("person_id", "_day").agg(F.max("start_ts").alias("_day_last"))
    days = days.select(
        "person_id", "_day", F.lag("_day_last").over(Window.partitionBy("person_id").orderBy("_day")).alias("_prev_day_last")
    )
    s = s.join(days, ["person_id", "_day"])
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    gap = fractional_days(micros_between(F.col("start_ts"), prev))
    return s.select("person_id", "session_id", "start_ts", gap.alias("gap_days")).where(F.col("gap_days") > 0)


def visits(ev: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each user's events grouped into visits that end after ``gap_minutes`` without an event.

    Rows: person_id, start_ts, end_ts, events, types (the distinct event texts), duration_minutes
    and credits.

    Events within one slot as wide as the gap always belong to one visit, so they are first
    reduced to a row per person and slot, with partial results before the shuffle. Visits then
    join neighbouring slots. A person has as many rows there as slots fit into the calendar,
    however many events. A visit may last for days.
    """
    gap = int(gap_minutes * 60_000_000)
    slots = ev.where("ts is not null").groupBy("person_id", F.expr(f"unix_micros(ts) div {gap}").alias("_slot")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("events"),
        F.collect_set("event").alias("_types"),
        F.sum("credits").alias("credits"),
    )
    in_order = Window.partitionBy("person_id").orderBy("_slot")
    idle = micros_between("start_ts", F.lag("end_ts").over(in_order))
    joined = (
        slots.withColumn("_opens", F.when(idle <= gap, 0).otherwise(1))
        .withColumn("_visit", F.sum("_opens").over(in_order))
        .groupBy("person_id", "_visit")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("events").alias("events"),
            F.array_distinct(F.flatten(F.collect_set("_types"))).alias("types"),
            F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credits"),
        )
    )
    minutes = micros_between("end_ts", "start_ts") / 60_000_000
    return joined.select("person_id", "start_ts", "end_ts", "events", "types", minutes.alias("duration_minutes"), "credits")


def inferred_sessions(ev: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """The :func:`visits` of every user with the number of their event types."""
    types = F.size("types").cast("long").alias("event_types")
    return visits(ev, gap_minutes).select("person_id", "start_ts", "end_ts", "events", types, "duration_minutes", "credits")


def mean_gap_per_user(gaps: DataFrame) -> DataFrame:
    return gaps.groupBy("person_id").agg(F.avg("gap_days").alias("mean_gap"))


def session_cadence(gaps: DataFrame) -> DataFrame:
    per_user = mean_gap_per_user(gaps)
    stats = per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("mean_gap").alias("mean_gap"))
    med = quantile_column(exact_quantiles(per_user, [], "mean_gap", [0.5]), [], 0.5, "median_gap")
    return stats.select("users", med.select("median_gap").scalar().alias("median_gap"), "mean_gap")


def cadence_histogram(gaps: DataFrame, cap: float = 30.0, bins: int = 30) -> DataFrame:
    """Per-user mean gap capped at ``cap``, in equal bins over the observed range.

    The first bin is closed on both sides, the others are (lo, hi]. When every value is
    equal the range is widened by 0.5 on each side. Empty bins are emitted with 0.
    """
    capped = mean_gap_per_user(gaps).select(F.least(F.col("mean_gap"), F.lit(cap)).alias("v"))
    bounds = capped.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    lo = bounds.select(F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))).scalar()
    hi = bounds.select(F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))).scalar()
    width = (hi - lo) / F.lit(float(bins))
    idx = F.least(F.greatest(F.ceil((F.col("v") - lo) / width).cast("int") - 1, F.lit(0)), F.lit(bins - 1))
    counts = capped.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = _bin_table(gaps.sparkSession, bins)
    out = grid.join(counts, "bin", "left")
    return out.select(
        (lo + F.col("bin") * width).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("users"),
    ).where(lo.isNotNull())


def top_decile_users(metrics: DataFrame, q: float = 0.9) -> DataFrame:
    """Sticky users at or above the sticky users' exact P90 of event count."""
    sticky = metrics.where(F.col("sticky") == 1)
    threshold = quantile_column(exact_quantiles(sticky, [], "total_events", [q]), [], q, "threshold")
    t = threshold.select("threshold").scalar()
    return sticky.select("person_id", "total_events", t.alias("threshold"), (F.col("total_events") >= t).alias("is_top"))


def top_decile_comparison(top: DataFrame, metrics: DataFrame) -> DataFrame:
    joined = top.select("person_id", "is_top").join(metrics, "person_id")
    return joined.groupBy(F.when(F.col("is_top"), F.lit("top")).otherwise(F.lit("rest")).alias("tier")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("total_events").alias("mean_events"),
        F.avg("depth").alias("mean_depth"),
        F.avg("active_months").alias("mean_active_months"),
        F.avg("span_days").alias("mean_span_days"),
    )


def first_events_after_window(ev: DataFrame, n: int = 3, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """The first n event names after day 7, per user, ordered by (ts, uuid).

    ``row_number() <= n`` lets Spark keep only n rows per person in each map task before
    the shuffle, so a very active person costs n rows per task.
    """
    post = with_signup(ev).where(F.col("offset_us") > cfg.window_micros)
    w = Window.partitionBy("person_id").orderBy("ts", "uuid")
    firsts = post.select("person_id", "event", F.row_number().over(w).alias("rn")).where(F.col("rn") <= n)
    return firsts.groupBy("person_id").agg(
        *[F.max(F.when(F.col("rn") == i, F.col("event"))).alias(f"e{i}") for i in range(1, n + 1)]
    )


def top_events_by_step(first: DataFrame, k: int = 10, steps: int = 3) -> DataFrame:
    long = first.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"e{i}").alias("event")) for i in range(1, steps + 1)])).alias("s")
    ).select("s.step", "s.event")
    counts = long.where(F.col("event").isNotNull()).groupBy("step", "event").agg(F.count(F.lit(1)).alias("users"))
    w = Window.partitionBy("step").orderBy(F.col("users").desc(), F.col("event").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def top_paths(first: DataFrame, k: int = 10) -> DataFrame:
    full = first.where(F.col("e1").isNotNull() & F.col("e2").isNotNull() & F.col("e3").isNotNull())
    seq = F.concat_ws(" → ", *[F.translate(F.col(f"e{i}"), "_", " ") for i in (1, 2, 3)])
    counts = full.groupBy(seq.alias("sequence")).agg(F.count(F.lit(1)).alias("users"))
    return counts.orderBy(F.col("users").desc(), F.col("sequence").asc()).limit(k)


def step_comparison(by_step: DataFrame) -> DataFrame:
    s1 = by_step.where(F.col("step") == 1).select("event", F.col("users").alias("p1"))
    s2 = by_step.where(F.col("step") == 2).select("event", F.col("users").alias("_p2"))
    s3 = by_step.where(F.col("step") == 3).select("event", F.col("users").alias("_p3"))
    out = s1.join(s2, "event", "left").join(s3, "event", "left")
    return out.select(
        "event",
        "p1",
        F.coalesce(F.col("_p2"), F.lit(0)).cast("long").alias("p2"),
        F.coalesce(F.col("_p3"), F.lit(0)).cast("long").alias("p3"),
    )


__all__ = [
    "activation_speed",
    "cadence_histogram",
    "depth_by_stickiness",
    "first_events_after_window",
    "post_window_top_events",
    "session_cadence",
    "session_gaps",
    "session_starts",
    "step_comparison",
    "stickiness_by_country",
    "sticky_cohort_summary",
    "sticky_user_metrics",
    "time_to_activation",
    "time_to_activation_histogram",
    "top_decile_comparison",
    "top_decile_users",
    "top_events_by_step",
    "top_paths",
    "zone_adoption",
]


def session_length_by_stickiness(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Session length (first to last event of a session id) of returning against one-week users.

    Sessions are one grouped pass over (person, session) with fixed-width minimum and
    maximum times, merged map-side; each session then takes its person's tier from the
    per-user aggregate by a join on person_id (a hot person's sessions, not events,
    meet there). The median is exact, by distributed running totals.
    """
    sessions = (
        ev.where(F.col("session_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("person_id", "session_id")
        .agg((micros_between(F.max("ts"), F.min("ts")) / F.lit(60_000_000.0)).alias("minutes"))
    )
    tiers = user_aggregates(ev, cfg).select(
        "person_id", F.when(F.col("sticky") == 1, F.lit("returning")).otherwise(F.lit("one_week")).alias("tier")
    )
    tiered = sessions.join(tiers, "person_id")
    stats = tiered.groupBy("tier").agg(
        F.count_distinct("person_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.avg("minutes").alias("mean_minutes"),
    )
    med = quantile_column(exact_quantiles(tiered, ["tier"], "minutes", [0.5]), ["tier"], 0.5, "median_minutes")
    return stats.join(med, "tier").select("tier", "users", "sessions", "mean_minutes", "median_minutes")
