"""Streaming daily active users and events, accepting events up to 30 days late.

Files arrive in order of ingestion time, so the first copy of a uuid is the one that counts.
The stream's state keeps that copy for each uuid, whatever day its later copies carry. The
state is dealt by uuid and kept in RocksDB, so a micro-batch looks up its own uuids only,
however long the history is. The events of uuids that are new in a batch are counted by day
and person and written under the batch's id. Days that the batch touches are recounted from
these rows, also under its id; readers take each day's latest count. The result doesn't depend
on where batches end, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import DAY_MICROS
from usagelens.functions.columns import micros_between
from usagelens.operators.events import clean_events, copy_order
from usagelens.session import ensure_utc
from usagelens.streaming.ingest import telemetry_stream
from usagelens.streaming.merge import read_if_exists


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COPY_COLUMNS = ("uuid", "person_id", "distinct_id", "created_at", "ts", "inserted_at")  # copies are told apart by these first


def first_copies(stream: DataFrame) -> DataFrame:
    """The first copy of each uuid: of the earliest micro-batch, then as in the canonical table.

    ``is_new`` tells whether that is the current micro-batch.
    """
    rows = clean_events(stream).where(F.col("person_id").isNotNull()).select(*COPY_COLUMNS, F.current_timestamp().alias("arrived"))
    first = rows.groupBy("uuid").agg(
        F.min(F.struct("arrived", copy_order(COPY_COLUMNS).alias("copy"))).alias("first"), F.max("arrived").alias("last")
    )
    is_new = (F.col("first.arrived") == F.col("last")).alias("is_new")
    return first.select("uuid", *[F.col(f"first.copy.{c}").alias(c) for c in ("person_id", "ts", "inserted_at")], is_new)


def run_daily_active_stream(
    spark: SparkSession, drop_dir: str, out: str, max_delay_days: int = 30, files_per_trigger: int | None = None,
    state_parts: int | None = None,
) -> None:
    """Process everything in the drop folder now (and stop), resuming from ``out``'s checkpoint.

    The first start fixes the number of parts of the state: ``state_parts``, or two for each core.
    Every part is opened and saved in every batch, so many small ones take long.
    """
    ensure_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        in_time = micros_between("inserted_at", "ts") <= max_delay_days * DAY_MICROS
        per_person = batch.where(F.col("is_new") & in_time).groupBy(F.to_date("ts").alias("day"), "person_id").agg(F.count("*").alias("events"))
        # Sorted by day, so that later reads skip the files of other days.
        per_person.orderBy("day").write.mode("overwrite").parquet(f"{out}/people/b={batch_id}")
        people = spark.read.schema("day date, person_id string, events long").parquet(f"{out}/people")
        days = [r[0] for r in people.where(F.col("b") == batch_id).select("day").distinct().collect()]
        if days:
            active = people.where(F.col("day").isin(*days)).groupBy("day", "person_id").agg(F.sum("events").alias("events"))
            counts = active.groupBy("day").agg(F.count("*").alias("active_users"), F.sum("events").alias("events"))
            counts.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/counts/b={batch_id}")

    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_parts or 2 * spark.sparkContext.defaultParallelism)
    writer = (
        first_copies(telemetry_stream(spark, drop_dir, files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
    )
    try:
        query = writer.start()  # takes the settings as they are now
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    query.awaitTermination()


def daily_active_users(spark: SparkSession, out: str) -> DataFrame:
    stored = read_if_exists(spark, f"{out}/counts")
    if stored is None:
        return spark.createDataFrame([], "day date, active_users bigint, events bigint")
    latest = stored.groupBy("day").agg(F.max_by(F.struct("active_users", "events"), "batch").alias("c"))
    return latest.select(
        "day",
        F.coalesce(F.col("c.active_users"), F.lit(0)).cast("long").alias("active_users"),
        F.coalesce(F.col("c.events"), F.lit(0)).cast("long").alias("events"),
    )
