"""The shareable export: keys, rare attributes, and figures that stay the same."""

import hashlib
import hmac
import json
from collections import Counter, defaultdict

import pytest

from tests.fixtures import telemetry_frame
from usagelens.operators.events import normalize_events
from usagelens.operators.sharing import shareable_events
from usagelens.operators.users import user_kpis, user_metrics
from usagelens.plans.common import canonical_events
from usagelens.plans.sharing import shareable_export

SECRET = b"made up for this test"


def _key(text, secret=SECRET):
    return text and hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_export_equals_plain_python(spark, data_root, tmp_path, folder):
    d = f"{data_root}/{folder}"
    events = canonical_events(spark, d).collect()
    persons = defaultdict(set)
    for r in events:
        persons[r["os"], r["country"], r["device"]].add(r["person_id"])
    expected, lost = {}, 0
    for r in events:
        group = r["os"], r["country"], r["device"]
        shown = group if len(persons[group]) >= 5 else (None,) * 3
        lost += shown != group
        expected[r["uuid"]] = (_key(r["person_id"]), _key(r["session_id"]), r["created_at"], r["ts"], r["event"], r["lib"], *shown, r["credits"])
    result = shareable_export(spark, d, SECRET)
    found = {r[0]: tuple(r)[1:] for r in result.collect()}
    assert found == expected
    report = spark.read.json(result.inputFiles()[0].rsplit("/", 2)[0] + "/report").first()
    assert report.asDict() == {"events": len(events), "events_without_attributes": lost}


def test_user_figures_are_the_same(spark, data_root):
    events = canonical_events(spark, f"{data_root}/sf0.001")
    shared = shareable_events(events, SECRET).withColumnsRenamed({"person_key": "person_id", "session_key": "session_id"})
    assert user_kpis(user_metrics(shared)).collect() == user_kpis(user_metrics(events)).collect()


def test_rare_attributes_at_the_border_and_hidden_secret(spark):
    # Made-up users: five share one combination, four another, which differs in case only.
    people = [(f"p{i}", "Linux") for i in range(5)] + [(f"q{i}", "linux") for i in range(4)]
    rows = [(f"u{i}-{k}", p, None, None, "sign_in", os, None, None, None) for i, (p, os) in enumerate(people) for k in range(3)]
    long_secret = b"made up, longer than one block of the hash: " * 3
    shared = shareable_events(normalize_events(telemetry_frame(spark, rows)), long_secret)
    assert Counter(r["os"] for r in shared.collect()) == {"Linux": 15, None: 12}
    assert {r["person_key"] for r in shared.collect()} == {_key(p, long_secret) for p, _ in people}
    plan = shared._jdf.queryExecution().toString().lower()
    padded = bytes(b ^ 0x36 for b in hashlib.sha256(long_secret).digest())
    assert padded.hex() not in plan and json.dumps(list(padded))[1:40] not in plan


def test_events_are_derived_once_and_stored_apart_from_the_export(spark, tmp_path, monkeypatch):
    import usagelens.plans.sharing as jobs
    from tests.fixtures import BOUNDARY_ROWS, telemetry_frame
    from usagelens.operators.events import normalize_events

    monkeypatch.setattr(jobs, "run_dir", lambda _, job: str(tmp_path / job))
    monkeypatch.setattr(jobs, "canonical_events", lambda s, _: normalize_events(telemetry_frame(s, BOUNDARY_ROWS)))
    exported = jobs.shareable_export(spark, "", b"made-up secret")
    stored = spark.read.parquet(str(tmp_path / "shareable_source"))
    assert stored.count() == exported.count() == len(BOUNDARY_ROWS)
    assert not {"person_id", "distinct_id", "session_id"} & set(exported.columns)
