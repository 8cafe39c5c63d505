"""Segment comparisons over the user table: activation rates and depth mixes.

Inputs are the user table (one row per person). Every operator is a grouped
aggregation with map-side partial aggregation; zero-filled grids are built by exploding
a small array of levels next to each group, never by a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, DEPTH_SEGMENTS, AnalysisConfig
from usagelens.functions.columns import micros_between, segment_order
from usagelens.operators.ranking import exact_quantiles, quantile_column


def _rate(users_col: str = "users", activated_col: str = "activated"):
    return F.try_divide(100.0 * F.col(activated_col), F.col(users_col)).alias("activation_rate")


def rate_by(users: DataFrame, dims: Sequence[str], min_users: int | None = None) -> DataFrame:
    """Users, activated users and activation rate per combination of non-null dims."""
    dims = list(dims)
    cond = None
    for d in dims:
        c = F.col(d).isNotNull()
        cond = c if cond is None else cond & c
    base = users.where(cond) if cond is not None else users
    out = base.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("activated"), F.lit(0)).cast("long").alias("activated"),
    )
    if min_users is not None:
        out = out.where(F.col("users") >= min_users)
    return out.select(*dims, "users", "activated", _rate())


def activation_by_platform(users: DataFrame) -> DataFrame:
    return rate_by(users, ["lib"])


def activation_by_os(users: DataFrame, min_users: int = 10) -> DataFrame:
    return rate_by(users, ["os"], min_users)


def activation_by_country(users: DataFrame, min_users: int = 5, k: int = 10) -> DataFrame:
    """The k countries with the most users (at least ``min_users``), ties by country."""
    rated = rate_by(users, ["country"], min_users)
    return rated.orderBy(F.col("users").desc(), F.col("country").asc()).limit(k)


def activation_by_cohort(users: DataFrame) -> DataFrame:
    return rate_by(users, ["signup_cohort"])


def activation_by_depth(users: DataFrame) -> DataFrame:
    rated = rate_by(users, ["depth_segment"])
    return rated.select(
        "depth_segment",
        segment_order("depth_segment").alias("segment_order"),
        "users",
        "activated",
        "activation_rate",
    )


def activation_by_cohort_segment(users: DataFrame) -> DataFrame:
    return rate_by(users, ["signup_cohort", "lib", "os"])


def depth_mix_by_platform(users: DataFrame) -> DataFrame:
    """Share of each depth segment within each platform, zero-filled for all three."""
    base = users.where(F.col("lib").isNotNull())
    counts = base.groupBy("lib", "depth_segment").agg(F.count(F.lit(1)).alias("n"))
    per_lib = base.groupBy("lib").agg(F.count(F.lit(1)).alias("lib_users"))
    grid = per_lib.select(
        "lib", "lib_users", F.explode(F.array(*[F.lit(s) for s in DEPTH_SEGMENTS])).alias("depth_segment")
    )
    joined = grid.join(counts, ["lib", "depth_segment"], "left")
    users_col = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        "lib",
        "depth_segment",
        users_col.alias("users"),
        F.try_divide(100.0 * users_col, F.col("lib_users")).alias("pct"),
    )


def depth_distribution(users: DataFrame) -> DataFrame:
    total = users.select(F.count(F.lit(1))).scalar()
    counts = users.groupBy("depth_score").agg(F.count(F.lit(1)).alias("users"))
    return counts.select("depth_score", "users", F.try_divide(100.0 * F.col("users"), total).alias("pct"))


def depth_mix_by_activation(users: DataFrame) -> DataFrame:
    """Depth-score shares within activated and non-activated users, zero-filled."""
    counts = users.groupBy("activated", "depth_score").agg(F.count(F.lit(1)).alias("n"))
    per_flag = users.groupBy("activated").agg(F.count(F.lit(1)).alias("flag_users"))
    scores = users.select(F.sort_array(F.collect_set("depth_score"))).scalar()
    grid = per_flag.select("activated", "flag_users", F.explode(scores).alias("depth_score"))
    joined = grid.join(counts, ["activated", "depth_score"], "left")
    users_col = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        F.col("activated").cast("int").alias("activated"),
        "depth_score",
        users_col.alias("users"),
        F.try_divide(100.0 * users_col, F.col("flag_users")).alias("pct"),
    )


def median_credits_by_depth(users: DataFrame) -> DataFrame:
    """Median total credits per depth segment among users who spent credits (exact)."""
    spenders = users.where(F.col("total_credits") > 0)
    counts = spenders.groupBy("depth_segment").agg(F.count(F.lit(1)).alias("users"))
    med = quantile_column(
        exact_quantiles(spenders, ["depth_segment"], "total_credits", [0.5]),
        ["depth_segment"],
        0.5,
        "median_credits",
    )
    return counts.join(med, ["depth_segment"], "left").select("depth_segment", "users", "median_credits")


def segment_lifecycle_metrics(users: DataFrame, dims: Sequence[str] = ("lib", "os", "device")) -> DataFrame:
    """Activation rate and median / P75 depth per dimension value and lifecycle stage.

    Depth scores take fewer than ten values, so the exact ``percentile`` aggregate holds
    at most ten counters per group.
    """
    staged = users.where(F.col("lifecycle_stage").isNotNull())
    long = staged.select(
        "lifecycle_stage",
        "activated",
        "depth_score",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("d"),
    ).select("d.dimension", "d.value", "lifecycle_stage", "activated", "depth_score")
    out = (
        long.where(F.col("value").isNotNull())
        .groupBy("dimension", "value", "lifecycle_stage")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("activated").alias("_act"),
            F.percentile("depth_score", [0.5, 0.75]).alias("_p"),
        )
    )
    return out.select(
        "dimension",
        "value",
        "lifecycle_stage",
        "users",
        _rate("users", "_act"),
        F.col("_p")[0].cast("double").alias("median_depth"),
        F.col("_p")[1].cast("double").alias("p75_depth"),
    )


def depth_by_lifecycle(users: DataFrame) -> DataFrame:
    staged = users.where(F.col("lifecycle_stage").isNotNull())
    out = staged.groupBy("lifecycle_stage").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("depth_score").cast("double").alias("min"),
        F.percentile("depth_score", [0.25, 0.5, 0.75]).alias("_p"),
        F.max("depth_score").cast("double").alias("max"),
    )
    return out.select(
        "lifecycle_stage",
        "users",
        "min",
        F.col("_p")[0].alias("q1"),
        F.col("_p")[1].alias("median"),
        F.col("_p")[2].alias("q3"),
        "max",
    )


def activation_funnel_by_cohort(ev: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Per sign-up cohort and signal event: users whose first such event came within the window.

    A user reaches a signal event when their earliest event of that name is at most the
    activation window after sign-up (earliest ``created_at``), the rule that makes a
    user activated, so a cohort's activated users are those reaching any of them. One
    grouped pass per person keeps the earliest time of each signal event (fixed-width
    minimums merged map-side, so a very active person costs one partial row per task);
    each person's row is exploded over the short signal list and counted per
    (cohort, event). Every cohort lists every signal event, with 0 when none reached it.
    """
    signals = list(cfg.signal_events)
    firsts = ev.groupBy("person_id").agg(
        F.min("created_at").alias("signup_dt"),
        *[F.min(F.when(F.col("event") == e, F.col("ts"))).alias(f"_first{i}") for i, e in enumerate(signals)],
    )
    within = [
        F.coalesce(micros_between(f"_first{i}", "signup_dt") <= F.lit(cfg.window_micros), F.lit(False))
        for i in range(len(signals))
    ]
    steps = F.array(*[F.struct(F.lit(e).alias("event"), within[i].alias("reached")) for i, e in enumerate(signals)])
    per_step = firsts.where(F.col("signup_dt").isNotNull()).select(
        F.date_format("signup_dt", "yyyy-MM").alias("signup_cohort"), F.explode(steps).alias("s")
    )
    counts = per_step.groupBy("signup_cohort", F.col("s.event").alias("event")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if("s.reached").alias("reached")
    )
    return counts.select(
        "signup_cohort", "event", "users", "reached", F.try_divide(100.0 * F.col("reached"), F.col("users")).alias("reach_rate")
    )
