"""Hand-computed answers on the boundary fixture (exact day 7, 1 microsecond late,
events before sign-up, tied times, elapsed versus calendar days, unparseable times)."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import BOUNDARY_ROWS, telemetry_frame
from usagelens.operators import behaviour as B
from usagelens.operators import events as E
from usagelens.operators import retention as R
from usagelens.operators import users as U


@pytest.fixture(scope="module")
def ev(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return E.normalize_events(telemetry_frame(spark, BOUNDARY_ROWS)).cache()


def by_person(df, *cols):
    return {r["person_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_user_table(ev):
    users = U.user_metrics(ev)
    got = by_person(users, "activated", "depth_score", "os", "total_credits", "days_since_last", "lifecycle_stage")
    assert got == {
        "a": (1, 2, "Linux", 1.5, 73, "Churned"),
        "b": (0, 1, "Linux", 0.0, 72, "Churned"),
        "c": (1, 1, "iOS", 0.0, 80, "Churned"),
        "d": (1, 4, "Linux", 2.5, 0, "New"),
        "e": (0, 1, None, 0.0, 7, "New"),
        "f": (0, 1, None, 0.0, None, None),
    }


def test_sticky_and_depth_without_other(ev):
    got = by_person(U.sticky_user_metrics(ev), "sticky", "depth")
    assert got == {"a": (0, 1), "b": (1, 1), "c": (0, 1), "d": (1, 3), "e": (0, 0), "f": (0, 0)}


def test_cohort_retention(ev):
    activity = R.user_month_activity(ev)
    ret = {(str(r["cohort"]), r["offset"]): r for r in R.cohort_retention(activity).collect()}
    sep = {o: ret[("2025-09-01", o)] for o in (-1, 0, 2)}
    assert all(r["cohort_size"] == 3 for r in sep.values())
    assert [round(sep[o]["retention_pct"], 1) for o in (-1, 0, 2)] == [33.3, 100.0, 33.3]


def test_month_over_month(ev):
    mom = {str(r["month"]): (str(r["next_month"]), r["active_users"], r["retained_next"]) for r in R.mom_retention(R.user_month_activity(ev)).collect()}
    assert mom["2025-08-01"] == ("2025-09-01", 1, 0)
    assert mom["2025-09-01"] == ("2025-11-01", 3, 1)
    assert "2025-11-01" not in mom


def test_first_country(ev):
    countries = {r["country"] for r in B.stickiness_by_country(ev).collect()}
    assert countries == {"IE", "IN", "GB"}


def test_time_to_activation(ev):
    got = {r["person_id"]: (round(r["days_to_act"], 6), r["speed"]) for r in B.time_to_activation(ev).collect()}
    assert got == {"b": (7.0, "Slow"), "d": (1.0, "Fast")}


def test_session_gaps_and_cadence(ev):
    gaps = B.session_gaps(B.session_starts(ev))
    assert sorted(round(r["gap_days"], 6) for r in gaps.collect()) == [10.0, 69.0]
    cad = B.session_cadence(gaps).first()
    assert (cad["users"], cad["median_gap"], cad["mean_gap"]) == (1, 39.5, 39.5)


def test_top_decile(ev):
    top = B.top_decile_users(U.sticky_user_metrics(ev)).collect()
    assert {round(r["threshold"], 6) for r in top} == {3.7}
    assert [r["person_id"] for r in top if r["is_top"]] == ["d"]


def test_paths(ev):
    paths = B.top_paths(B.first_events_after_window(ev)).collect()
    assert [(r["sequence"], r["users"]) for r in paths] == [("application open → files upload → sign in", 1)]


def test_unparseable_times_are_null(ev):
    f = ev.where(F.col("person_id") == "f").first()
    assert f["ts"] is None and f["created_at"] is None
