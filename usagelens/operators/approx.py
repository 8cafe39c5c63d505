"""Cheap dashboard estimates for very large logs: sketches instead of exact distincts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_active_users(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily and monthly active users by HyperLogLog++ (relative standard error ``rsd``).

    Canonical events hold one row per uuid, so ``events`` is an exact row count. Both
    periods come from one scan: each event is expanded to its day and its month.
    """
    dated = ev.where(F.col("ts").isNotNull())
    periods = dated.select(
        "person_id",
        F.explode(
            F.array(
                F.struct(F.lit("day").alias("period"), F.to_date("ts").alias("start")),
                F.struct(F.lit("month").alias("period"), F.trunc("ts", "MM").alias("start")),
            )
        ).alias("p"),
    ).select("p.period", "p.start", "person_id")
    return periods.groupBy("period", "start").agg(
        F.approx_count_distinct("person_id", rsd).alias("users"), F.count(F.lit(1)).alias("events")
    )


def approx_quantiles(
    users: DataFrame, metrics: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles (rank error at most 1 / ``accuracy`` of n) of each metric."""
    long = users.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("kv")
    ).select("kv.metric", "kv.v")
    agg = long.groupBy("metric").agg(F.percentile_approx("v", list(probs), accuracy).alias("vals"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select("metric", F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))).alias("z")).select(
        "metric", F.col("z.q").alias("q"), F.col("z.value").alias("value")
    )
