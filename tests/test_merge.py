"""Merging batches into stored tables: few files for each date, and no row that can't count."""

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import telemetry_frame
from usagelens.streaming.incremental import merge_batch

SIGNUP = "2025-12-10 00:00:00"


def _files(table):
    return table.select(F.input_file_name()).distinct().count()


def _batch(spark, events):
    rows = [(uuid, "p", SIGNUP, f"2025-12-{day} 10:00:00", "run_block", None, None, None, None) for uuid, day in events]
    return telemetry_frame(spark, rows)


def test_a_later_copy_with_another_date_is_not_stored(spark, tmp_path):
    state = str(tmp_path)
    later = F.col("inserted_at") + F.expr("interval 30 days")
    merge_batch(spark, _batch(spark, [("a", "12"), ("b", "12")]), state, "one-1")
    fresh, redo = merge_batch(spark, _batch(spark, [("a", "20"), ("c", "20")]).withColumn("inserted_at", later), state, "two-2")
    assert [r["uuid"] for r in fresh.collect()] == ["c"] and redo.count() == 0
    assert sorted(r["uuid"] for r in spark.read.parquet(f"{state}/events").collect()) == ["a", "b", "c"]
