"""Exact ranks, running totals and quantiles without a single-task window.

A window with no partition key, or partitioned by a two-valued label, runs in one or two
tasks no matter how large the input is. These helpers keep such orderings distributed:

1. split each group's ordering key into buckets at approximate quantile cut points
   (the cuts only affect balance, never the result);
2. total every bucket (a small table: groups x buckets rows);
3. turn bucket totals into offsets with a window over that small table;
4. compute running totals inside each bucket with a window partitioned by
   (group, bucket), so many tasks share the work, and add the offsets.

The results are exact. Groups must be few (labels, column names, segments), because
one set of cut points is kept per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _buckets(df: DataFrame, requested: int | None) -> int:
    if requested:
        return max(1, int(requested))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    tiebreak_cols: Sequence[str] = (),
    buckets: int | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``before_<c>``: the total of ``c`` over rows strictly earlier in the group.

    Rows are ordered by the numeric ``order_col`` (ascending, non-null), then by
    ``tiebreak_cols``. Rows with equal ``order_col`` always land in the same bucket.
    """
    g = list(group_cols)
    n_buckets = _buckets(df, buckets)
    key = F.col(order_col)
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = df.groupBy(*g).agg(
            F.array_distinct(F.percentile_approx(key, probs, accuracy)).alias("_cuts")
        )
        if g:
            x = df.join(cuts, g)
        else:
            x = df.withColumn("_cuts", cuts.select("_cuts").scalar())
        x = x.withColumn("_bucket", F.size(F.filter("_cuts", lambda c: c < key))).drop("_cuts")
    else:
        x = df.withColumn("_bucket", F.lit(0))

    totals = x.groupBy(*g, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    prior = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(prior), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    local = (
        Window.partitionBy(*g, "_bucket")
        .orderBy(key, *[F.col(t) for t in tiebreak_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Without this, the window would reuse a partitioning by the few groups alone.
    x = x.repartition(*g, "_bucket").select(
        "*", *[F.coalesce(F.sum(c).over(local), F.lit(0)).alias(f"_loc_{c}") for c in sum_cols]
    )
    out = x.join(offsets, g + ["_bucket"])
    return out.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"before_{c}") for c in sum_cols],
    )


def global_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreak_cols: Sequence[str] = (),
    name: str = "rank0",
    buckets: int | None = None,
) -> DataFrame:
    """Exact 0-based position of each row within its group (order_col, then tiebreaks)."""
    ranked = running_totals(
        df.withColumn("_one", F.lit(1)),
        group_cols,
        order_col,
        ["_one"],
        tiebreak_cols,
        buckets,
    )
    return ranked.withColumnRenamed("before__one", name).drop("_one")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    buckets: int | None = None,
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, exactly.

    For n non-null values sorted ascending, quantile p is ``v[lo] + (h - lo) * (v[hi] -
    v[lo])`` with ``h = (n - 1) p``, ``lo = floor(h)`` and ``hi = ceil(h)`` (0-based),
    the rule of ``numpy.percentile`` and DuckDB ``quantile_cont``. Returns one row per
    group and probability: group columns, ``q`` and ``value`` (double).

    Values are first reduced to (value, count) pairs, so memory never holds a whole group;
    the ordering is distributed by :func:`running_totals`.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    counts = (
        df.where(v.isNotNull())
        .groupBy(*g, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ordered = running_totals(counts, g, "_v", ["_n"], buckets=buckets)
    sizes = counts.groupBy(*g).agg(F.sum("_n").alias("_size"))
    wanted = sizes.select(
        *g,
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q"),
        "_size",
    ).withColumn("_h", (F.col("_size") - 1) * F.col("q"))
    wanted = wanted.select(
        *g,
        "q",
        F.col("_h"),
        F.floor("_h").cast("long").alias("_lo"),
        F.ceil("_h").cast("long").alias("_hi"),
    )
    positions = wanted.groupBy(*g).agg(
        F.collect_list(F.struct("q", "_lo", "_hi", "_h")).alias("_want")
    )
    # Each (value, count) row covers positions [before, before + count); keep the wanted
    # positions it covers. The wanted list per group has 2 entries per probability.
    hits = ordered.join(positions, g) if g else ordered.withColumn(
        "_want", positions.select("_want").scalar()
    )
    start = F.col("before__n")
    end = start + F.col("_n")
    hits = hits.select(
        *g,
        "_v",
        F.filter(
            "_want",
            lambda w: ((w["_lo"] >= start) & (w["_lo"] < end)) | ((w["_hi"] >= start) & (w["_hi"] < end)),
        ).alias("_w"),
        start.alias("_start"),
        end.alias("_end"),
    ).select(*g, "_v", "_start", "_end", F.explode("_w").alias("w"))
    lo_v = F.max(F.when((F.col("w._lo") >= F.col("_start")) & (F.col("w._lo") < F.col("_end")), F.col("_v")))
    hi_v = F.max(F.when((F.col("w._hi") >= F.col("_start")) & (F.col("w._hi") < F.col("_end")), F.col("_v")))
    res = hits.groupBy(*g, F.col("w.q").alias("q"), F.col("w._h").alias("_h"), F.col("w._lo").alias("_lo")).agg(
        lo_v.alias("_vlo"), hi_v.alias("_vhi")
    )
    return res.select(
        *g,
        "q",
        (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
    )


def quantile_column(quantiles: DataFrame, group_cols: Sequence[str], p: float, name: str) -> DataFrame:
    """One probability of :func:`exact_quantiles` as a column keyed by the groups."""
    return quantiles.where(F.col("q") == F.lit(float(p))).select(*group_cols, F.col("value").alias(name))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A stable 64-bit hash of the key columns, salted by a seed (shuffle order by seed)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
