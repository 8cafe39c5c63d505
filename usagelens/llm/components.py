"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import Workspace, join_once


def _toward_minimum(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (a, b) with a > b."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = join_once(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = join_once(large, least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
    return small.union(least).distinct()


def components(work: Workspace, links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (id, component) for every id that has a link; component is its smallest reachable id.

    Each step replaces edges by edges to smaller ids, so the number of edges never grows and
    the steps needed grow with the logarithm of the longest path. Links to oneself count for
    nothing; repeated links and either order of the two ends are fine.
    """
    edges = work.keep(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links"
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
        edges = work.keep(_toward_minimum(edges), "links")
