"""Corpus tables, and working tables that cut lineage between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def split_skewed_joins(spark: SparkSession) -> None:
    """Split a key with many rows over several tasks, also where the next step needs those rows together.

    That step then shuffles once more, which costs less than one task with a large share of all rows.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def join_once(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with ``facts``, which has at most one row for each value of ``key``.

    A value with a large share of the rows is split over tasks (see :func:`split_skewed_joins`).
    Spark can do so only if both sides are shuffled for the join itself. Facts that were
    grouped by the key would not be, hence the second join key.
    """
    code = F.xxhash64(key).alias("_code")
    return rows.select("*", code).join(facts.select("*", code), [key, "_code"]).drop("_code")


class Workspace:
    """Tables of one run under the shared folder, which outlive a lost executor."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self._tables = 0

    def keep(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Write a table and return it as read back."""
        self._tables += 1
        path = f"{self.folder}/{self._tables:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
