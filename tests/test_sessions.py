"""Session gaps found per (person, day) and stitched across days equal a plain sort-and-diff."""

import datetime as dt
import random

import pandas as pd

from usagelens.operators.behaviour import inferred_sessions, session_gaps


def test_session_gaps_match_brute_force(spark):
    # Made-up session starts: one heavy person with many sessions a day (some starting at
    # the same instant), a few light persons, and gaps that cross empty days.
    rnd = random.Random(11)
    rows = []
    base = dt.datetime(2025, 9, 1)
    for i in range(3000):
        t = base + dt.timedelta(seconds=rnd.randint(0, 60 * 86400))
        rows.append(("heavy", f"h{i}", t))
    for i in range(60):
        t = base + dt.timedelta(seconds=rnd.randint(0, 60 * 86400))
        rows.append((f"p{i % 5}", f"s{i}", t))
    for i in range(20):
        rows.append(("heavy", f"tie{i}", rows[i][2]))
    starts = spark.createDataFrame(rows, "person_id string, session_id string, start_ts timestamp")
    got = sorted(
        (r["person_id"], r["session_id"], round(r["gap_days"], 9)) for r in session_gaps(starts).collect()
    )
    pdf = pd.DataFrame(rows, columns=["person_id", "session_id", "start_ts"]).sort_values(["person_id", "start_ts", "session_id"])
    pdf["gap"] = pdf.groupby("person_id")["start_ts"].diff().dt.total_seconds() / 86400.0
    want = sorted(
        (p, s, round(g, 9)) for p, s, g in pdf[["person_id", "session_id", "gap"]].itertuples(index=False) if g > 0
    )
    assert got == want


def test_inferred_sessions_match_brute_force(spark):
    # Made-up events: gaps of exactly the limit, just above it, and times before 1970.
    gap = dt.timedelta(minutes=30)
    rnd = random.Random(12)
    rows, want = [], []
    for person, start in (("a", dt.datetime(2025, 9, 1, 0, 7)), ("b", dt.datetime(1969, 12, 31, 22)), ("c", dt.datetime(2025, 9, 30, 23, 59, 59))):
        t, visit = start, None
        for i in range(300):
            step = rnd.choice([dt.timedelta(0), dt.timedelta(minutes=3), gap, gap + dt.timedelta(microseconds=1), dt.timedelta(hours=9)])
            t += step
            if visit is None or step > gap:
                visit = [person, t, t, 0, set(), 0.0]
                want.append(visit)
            event, credits = f"e{i % 4}", None if i % 3 else 0.5
            visit[2], visit[3], visit[5] = t, visit[3] + 1, visit[5] + (credits or 0)
            visit[4].add(event)
            rows.append((person, t, event, credits))
    rows += [("a", None, "e", 1.0)]
    rnd.shuffle(rows)
    found = inferred_sessions(spark.createDataFrame(rows, "person_id string, ts timestamp, event string, credits double"))
    got = sorted(tuple(r[c] for c in ("person_id", "start_ts", "end_ts", "events", "event_types", "credits")) for r in found.collect())
    assert got == sorted((p, a, b, n, len(types), c) for p, a, b, n, types, c in want)
