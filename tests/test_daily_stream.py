"""Daily active users of a stream whose later files repeat and contradict earlier events."""

import datetime as dt

from tests.fixtures import telemetry_frame
from usagelens.streaming.daily import daily_active_users, run_daily_active_stream

SIGNUP = "2025-12-10 00:00:00"


def _land(spark, drop, events):
    rows = [(uuid, person, SIGNUP, f"2025-12-{day} 10:00:00", "run_block", None, None, None, None) for uuid, person, day in events]
    telemetry_frame(spark, rows).write.mode("append").parquet(drop)


def test_first_copies_count_and_only_touched_days_are_read(spark, tmp_path):
    drop, out = str(tmp_path / "drop"), str(tmp_path / "out")

    def counts():
        return {r["day"].day: (r["active_users"], r["events"]) for r in daily_active_users(spark, out).collect()}

    # Made-up events: (uuid, person, day of December).
    _land(spark, drop, [("a", "p", "12"), ("b", "p", "12"), ("c", "q", "13")])
    run_daily_active_stream(spark, drop, out)
    assert counts() == {12: (1, 2), 13: (1, 1)}
    # "a" comes again with another day and person, which don't count; "d" is new.
    _land(spark, drop, [("a", "z", "14"), ("d", "q", "12")])
    run_daily_active_stream(spark, drop, out)
    assert counts() == {12: (2, 3), 13: (1, 1)}
    touched = spark.read.parquet(f"{out}/counts/b=1")
    assert {r["day"] for r in touched.collect()} == {dt.date(2025, 12, 12)}
    # The state, not a table, tells repeated uuids: it holds one row for each.
    state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    assert {r["key"]["uuid"] for r in state.collect()} == {"a", "b", "c", "d"}


def test_the_state_has_few_parts(spark, tmp_path):
    drop, out = str(tmp_path / "drop"), str(tmp_path / "out")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        _land(spark, drop, [("a", "p", "12")])
        run_daily_active_stream(spark, drop, out)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [p for p in (tmp_path / "out" / "_checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism
