"""Mix sources to target shares: how many words to take from every document.

Each source gets a budget of words by its weight. Every document has a fixed hash, and a source
takes the documents whose hash lies below a threshold, so a larger budget takes the same
documents and more. Thresholds are found without sorting: words are summed by source and hash
bucket, the bucket in which the budget runs out is cut into finer buckets, and so on. All steps
are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import Workspace, read_table

WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating
MOST_REPEATS = 3
LEVEL_BITS = 12  # of the hash, for the buckets of one level
#: The last buckets are so fine that one of 5 billion documents is alone with a chance of 0.93.
LEVELS = 3


def count_words(text: Column) -> Column:
    """Runs without ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def by_name(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources ``weights`` in turn, in order of their names, a null one last."""
    place = F.expr("row_number() over (order by source nulls last) - 1")
    return sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights)))


def source_targets(sources: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add each source's target in words to rows (source, source_size, weight), one per source.

    Targets are in proportion to the weights and add up to all words, but none is above
    ``repeats`` times its source's size; what such sources can't take goes to the others.
    """
    # Sources reach their limit in the order of limit / weight. One has reached it if the words
    # needed to lift all sources to its own words per weight are there.
    order = f"order by {repeats} * source_size / weight, source nulls last rows between"
    return (
        sources.withColumn("earlier", F.expr(f"coalesce(sum({repeats} * source_size) over ({order} unbounded preceding and 1 preceding), 0)"))
        .withColumn("left", F.expr(f"sum(weight) over ({order} current row and unbounded following)"))
        .withColumn("full", F.expr(f"earlier + {repeats} * source_size / weight * left <= sum(source_size) over ()"))
        .withColumn("rest", F.expr(f"sum(if(full, (1 - {repeats}) * source_size, source_size)) over ()"))
        .withColumn("open", F.expr("sum(if(full, 0, weight)) over ()"))
        .withColumn("target", F.expr(f"if(full, {repeats} * double(source_size), rest * weight / open)"))
        .select("source", "source_size", "target")
    )


def _bucket(level: int) -> Column:
    """The part of the hash up to this level."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level)


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from every document (doc_id, text, source) so that sources meet their targets.

    Returns doc_id, size (words), source_size and target (of its source) and taken. A source with
    a target beyond its size takes all documents once or more. The rest of its budget goes to
    documents below a threshold of a hash of doc_id and text; the one at the threshold gives
    only its first words, and rows that are equal there share. Targets are met but for rounding,
    and the same rows give the same mix. Null sources are one source; a null or blank text has size 0.
    """
    work = Workspace(documents.sparkSession, "mixing")
    sizes = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("hash")
    )
    sizes = work.keep(sizes, "sizes")
    sources = by_name(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    copies = F.expr("if(source_size = 0, 0, int(floor(target / source_size)))")
    budgets = source_targets(sources, repeats).withColumn("copies", copies).withColumn("budget", F.expr("target - copies * source_size"))
    # The part of the hash where the budget runs out, the words there, and what is left for them.
    cut = work.keep(budgets.selectExpr("*", "0L as edge", "source_size as edge_size"), "budgets")
    rows = sizes.where("size > 0").select("source", "size", "hash")
    for level in range(1, LEVELS + 1):
        facts = cut.select(F.col("source").alias("of"), "edge")
        inside = F.expr("source <=> of") & (_bucket(level - 1) == F.col("edge") if level > 1 else F.lit(True))
        rows = rows.join(facts, inside, "left_semi")
        buckets = rows.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        before = "coalesce(sum(words) over (partition by source order by bucket rows between unbounded preceding and 1 preceding), 0)"
        found = buckets.withColumn("before", F.expr(before)).withColumnRenamed("source", "of").join(cut.select("source", "budget"), F.expr("of <=> source"))
        found = found.where("before <= budget").groupBy("of").agg(F.max(F.struct("bucket", "before", "words")).alias("at"))
        cut = work.keep(
            cut.join(found, F.expr("source <=> of"), "left").select(
                "source", "source_size", "target", "copies",
                F.expr("budget - coalesce(at.before, 0)").alias("budget"), F.expr("coalesce(at.bucket, 0)").alias("edge"), F.expr("coalesce(at.words, 0)").alias("edge_size"),
            ),
            f"level-{level}",
        )
    part = F.when(_bucket(LEVELS) < F.col("edge"), F.col("size")).when(
        (_bucket(LEVELS) == F.col("edge")) & (F.col("edge_size") > 0), F.expr("least(size, bigint(round(size * (budget / edge_size))))")
    )
    return (
        sizes.join(cut.withColumnRenamed("source", "of"), F.expr("source <=> of"))
        .withColumn("taken", F.expr("copies * size") + F.coalesce(part, F.lit(0)))
        .select("doc_id", "size", "source_size", "target", F.col("taken").cast("long"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table, mixed by its sources."""
    return mix(read_table(spark, data_dir, "documents"))
