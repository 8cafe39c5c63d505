"""Ranking of recent sign-ups by a model that knows nothing after the cut."""

from tests.fixtures import telemetry_frame
from usagelens.plans.model import score_new_signups

OLD, NEW = "2025-01-01 00:00:00", "2025-03-05 00:00:00"


def _rows(events):
    return [(f"{i:05}", person, signup, f"2025-{day} 00:00:00", event, None, None, None, None) for i, (person, signup, day, event) in enumerate(events)]


def test_later_events_never_change_the_ranking(spark, tmp_path):
    # Made-up users: of 400 early ones, those who ran a block came back and the others didn't.
    events = []
    for i in range(400):
        events.append((f"old{i}", OLD, "01-02", "sign_in" if i % 2 else "run_block"))
        if i % 2 == 0:
            events.append((f"old{i}", OLD, "01-11", "application_open"))
    events += [("n1", NEW, "03-06", "run_block"), ("n1", NEW, "03-31", "sign_in"), ("n2", NEW, "03-06", "run_block")]
    events += [("n3", NEW, "03-06", "sign_in"), ("n4", NEW, "03-06", "sign_in"), ("n4", NEW, "03-20", "sign_in")]
    # After the cut (1 March) the others come back as well, with events that nobody had before.
    later = [(f"old{i}", OLD, "03-10", f"later{i % 20}") for i in range(1, 400, 2)]
    found = []
    for name, rows in (("before", events), ("after", events + later)):
        telemetry_frame(spark, _rows(rows)).write.parquet(str(tmp_path / name / "telemetry.parquet"))
        ranked = score_new_signups(spark, str(tmp_path / name)).orderBy("rank").collect()
        found.append([tuple(r[c] for c in ("person_id", "rank", "returned", "probability")) for r in ranked])
    assert [x[:3] for x in found[0]] == [("n1", 1, 1), ("n2", 2, 0), ("n3", 3, 0), ("n4", 4, 1)]
    high, same_high, low, same_low = (x[3] for x in found[0])
    assert high == same_high > 0.5 > low == same_low
    assert [x[:3] for x in found[1]] == [x[:3] for x in found[0]]
    assert all(abs(a[3] - b[3]) < 1e-6 for a, b in zip(*found, strict=True))
