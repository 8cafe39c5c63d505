"""A person with most of the events is joined in several tasks, with the same result."""

from pyspark.sql import functions as F

from usagelens.operators.events import with_signup
from usagelens.session import ensure_utc

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_a_hot_person_is_split(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        ensure_utc(spark)
        ev = spark.range(0, 40_000, numPartitions=16).select(
            F.expr("uuid() as uuid"),
            F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id")).cast("string").alias("person_id"),
            F.timestamp_micros(F.col("id") * 1_000_000).alias("ts"),
            F.timestamp_micros(F.col("id") * 1_000_000 - 5_000_000).alias("created_at"),
        )
        latest = with_signup(ev).groupBy("person_id").agg(F.max("offset_us").alias("last"), F.count("*").alias("n"))
        rows = {r["person_id"]: (r["last"], r["n"]) for r in latest.collect()}
        assert rows["0"] == (39_999_000_000 + 5_000_000 - 0, 30_001)
        assert rows["4"] == (5_000_000, 1)
        assert "skew=true" in latest._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
