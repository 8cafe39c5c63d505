"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written before the
next one reads it. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import contamination, near_duplicates, quality_classifier, secrets, word_pieces
from usagelens.llm.tables import Workspace, read_table

KEY = "_key"  # of a row within one stage: its doc_id, or a number if that is null or repeated
REPEATED = "_repeated"
NUMBERED_FROM = 1 << 62


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out what the quality classifier rejects; without labels of both kinds, nothing."""
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.good_documents(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows count by themselves: those with a null doc_id take part like others, and of repeated
    rows one stays. Documents without words are in no group and stay.
    """
    work = Workspace(spark, "corpus_pipeline")
    # Usually none or few, so a table that Spark can see to be small.
    repeated = work.keep(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias(REPEATED)), "repeated")
    own = F.when(F.col("doc_id").isNull() | F.col(REPEATED), F.lit(NUMBERED_FROM) + F.monotonically_increasing_id()).otherwise(F.col("doc_id"))
    keyed = work.keep(docs.join(repeated, "doc_id", "left").select(*docs.columns, own.alias(KEY)), "keyed")
    groups = near_duplicates.near_duplicates(keyed.select(F.col(KEY).alias("doc_id"), "text"))
    return keyed.join(groups.where("kept").select(F.col("doc_id").alias(KEY)), KEY, "left_semi").drop(KEY)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item; null texts contain none."""
    return contamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; null texts stay null."""
    return secrets.without_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: doc_id and ids, in a row for each document; null and empty texts have no ids."""
    return word_pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
