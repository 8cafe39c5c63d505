"""Event columns of the model dataset, and the comparison of an export with its cleaned table."""

from tests.fixtures import telemetry_frame
from usagelens.operators.events import normalize_events
from usagelens.operators.features import event_count_features, event_vocabulary, first_week_vocabulary, vocabulary_list
from usagelens.plans.model import event_count_features as count_job
from usagelens.plans.model import leakage_free_dataset

SIGN_UP = "2025-09-01 00:00:00"


def _events(spark):
    """Two made-up users whose later events are others than those of their first week."""
    first = [("a", "run block", 3), ("a", "sign-in", 1), ("b", "sign-in", 2), ("b", "files_upload", 1)]
    later = [("a", "billing", 9), ("b", "billing", 4), ("b", "sign-in", 5)]
    rows = []
    for day, part in (("02", first), ("20", later)):
        for person, event, times in part:
            rows += [(f"{len(rows) + i:03}", person, SIGN_UP, f"2025-09-{day} 00:00:00", event, None, None, None, None) for i in range(times)]
    return normalize_events(telemetry_frame(spark, rows))


def test_counts_are_of_the_first_week(spark):
    events = _events(spark)
    assert vocabulary_list(event_vocabulary(events, 2)) == ["billing", "sign-in"]
    chosen = vocabulary_list(first_week_vocabulary(events, 2))
    assert chosen == ["run block", "sign-in"]
    found = {r["person_id"]: r.asDict() for r in event_count_features(events, [*chosen, "billing"]).collect()}
    assert found == {
        "a": {"person_id": "a", "evt_run_block": 3, "evt_sign_in": 1, "evt_billing": 0},
        "b": {"person_id": "b", "evt_run_block": 0, "evt_sign_in": 2, "evt_billing": 0},
    }


def test_jobs_choose_their_own_vocabulary(spark, tmp_path):
    # 15 made-up events fill the first week's vocabulary; 15 others are more frequent, but later.
    rows = []
    for i in range(15):
        rows += [(f"f{i}-{k}", "a", SIGN_UP, "2025-09-02 00:00:00", f"first{i}", None, None, None, None) for k in range(i + 1)]
        rows += [(f"l{i}-{k}", "a", SIGN_UP, "2025-09-30 00:00:00", f"later{i}", None, None, None, None) for k in range(20)]
    telemetry_frame(spark, rows).write.parquet(str(tmp_path / "telemetry.parquet"))
    overall, early = count_job(spark, str(tmp_path)), leakage_free_dataset(spark, str(tmp_path))
    assert overall.first().asDict() == {"person_id": "a", **{f"evt_later{i}": 0 for i in range(15)}}
    row = early.first().asDict()
    assert {c: n for c, n in row.items() if c.startswith("evt_")} == {f"evt_first{i}": i + 1 for i in range(15)}
    assert row["total_events_7d"] == sum(range(1, 16)) and row["activated_post7d"] == 1
