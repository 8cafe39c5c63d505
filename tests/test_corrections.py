"""Small cases with results worked out by hand."""

import datetime as dt
import gzip
import os

import pyarrow.parquet as pq
import pytest
from usagelens.operators.behaviour import inferred_sessions
from usagelens.operators.events import dedupe_by_uuid
from usagelens.operators.quality import late_arrival_report
from usagelens.operators.retention import month_over_month_by_segment
from usagelens.streaming.incremental import CommitLog

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def test_a_segment_that_nobody_returns_to_shows_zero(spark):
    activity = spark.createDataFrame([("a", JAN), ("a", MAR), ("b", JAN), ("b", FEB), ("b", MAR)], "person_id string, month date")
    segments = spark.createDataFrame([("a", "web", "Linux"), ("b", "web", "iOS")], "person_id string, lib string, os string")
    found = {(r["os"], r["month"]): (r["next_month"], r["retention_rate"]) for r in month_over_month_by_segment(activity, segments).collect()}
    assert found == {("Linux", JAN): (FEB, 0.0), ("iOS", JAN): (FEB, 100.0), ("iOS", FEB): (MAR, 100.0)}


def test_delay_counts_from_the_earliest_copy_of_any_day(spark):
    at = lambda day, hour: dt.datetime(2025, 1, day, hour)
    rows = [("x", at(1, 0), at(1, 2)), ("x", at(2, 0), at(9, 0)), ("y", at(2, 0), at(4, 0))]
    report = late_arrival_report(spark.createDataFrame(rows, "uuid string, ts timestamp, inserted_at timestamp"))
    found = {r["day"].day: (r["rows"], r["distinct_events"], r["late_1d"], r["max_delay_hours"]) for r in report.collect()}
    assert found == {1: (1, 1, 0, 2.0), 2: (2, 2, 1, 48.0)}


def test_an_unreadable_commit_log_is_an_error(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.entries() == {}
    log.commit("first", 1)
    assert log.entries() == {"first": 1}
    broken = tmp_path / "_commits" / "batch=second"
    os.makedirs(broken)
    (broken / "part-0.json.gz").write_bytes(gzip.compress(b'{"seq": 2}' * 50)[:25])  # cut off on purpose
    with pytest.raises(Exception, match="(?i)end of|EOF|FAILED_READ_FILE"):
        log.entries()


def test_a_repeated_event_is_one_whole_copy(spark):
    # Made-up copies of one uuid: the last comes later, the first two tie and differ.
    at = dt.datetime(2025, 1, 1)
    rows = [("u", "b", None, at), ("u", "b", "web", at), ("u", "a", None, at), ("u", "0", "web", at + dt.timedelta(1))]
    copies = spark.createDataFrame(rows, "uuid string, person_id string, lib string, inserted_at timestamp")
    assert [tuple(r) for r in dedupe_by_uuid(copies).collect()] == [("u", "a", None, at)]
    assert [tuple(r) for r in dedupe_by_uuid(copies.where("person_id = 'b'")).collect()] == [("u", "b", "web", at)]


def test_visits_end_after_thirty_quiet_minutes_even_at_midnight(spark):
    start = dt.datetime(2025, 1, 1, 23, 40)
    minutes = [0, 30, 55, 86, 86, 3000]
    rows = [("p", start + dt.timedelta(minutes=m), "run", 1.0 if m else None) for m in minutes]
    found = inferred_sessions(spark.createDataFrame(rows, "person_id string, ts timestamp, event string, credits double"))
    assert sorted((r["start_ts"], r["events"], r["duration_minutes"], r["credits"]) for r in found.collect()) == [
        (start, 3, 55.0, 2.0), (start + dt.timedelta(minutes=86), 2, 0.0, 2.0), (start + dt.timedelta(minutes=3000), 1, 0.0, 1.0)]
